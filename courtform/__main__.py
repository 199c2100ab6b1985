"""CLI entry point for ``python -m courtform`` and ``spark-submit courtform/__main__.py``."""

from courtform.cli import main

if __name__ == "__main__":
    main()
