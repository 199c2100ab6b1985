"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def clean_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of the text for use as a join key."""
    return F.unhex(F.md5(clean_text())).alias("text_key")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside higher-order functions, and may inline an
    aliased column into them, where it would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(column: str, n_folds: int, fold: int) -> Column:
    """Check whether an id's CRC-32 modulo ``n_folds`` equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col(column).cast("string")) % n_folds).eqNullSafe(fold)
