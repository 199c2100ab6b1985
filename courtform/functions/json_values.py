"""Strictly typed JSON value extraction using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double. Unlike a cast, return null for ``"12"`` and ``true``."""
    return F.to_json(value).try_cast("double")


def json_string(value: Column) -> Column:
    """Extract a JSON string. Unlike a cast, return null for all other JSON types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


READERS = {"double": json_number, "string": json_string}
