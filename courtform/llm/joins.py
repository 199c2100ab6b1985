"""Helpers for joining documents to result tables with minimal shuffling of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.session import snapshot

BROADCAST_SETTING = "spark.courtform.corpusBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast.

    Size is measured as JSON, which includes nested values and, unlike Parquet, is uncompressed.
    The threshold is the session's ``spark.courtform.corpusBroadcastBytes``.
    """
    df = snapshot(df)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return df, size_bytes <= threshold


def prepare_build_side(df: DataFrame) -> DataFrame:
    """Prepare a narrow DataFrame as the build side of a join with document texts.

    Small inputs use a broadcast join, which avoids shuffling the texts. Large inputs use a shuffle
    hash join, which shuffles the texts but avoids sorting them.
    """
    df, can_broadcast = materialize_and_check_broadcast(df)
    return df.hint("broadcast" if can_broadcast else "shuffle_hash")
