"""Streaming job that writes wide team-game rows once all five families' responses have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtform.operators.box_scores import pivot_families
from courtform.operators.keyed import first_per_key
from courtform.operators.responses import (
    decode,
    ensure_min_parallelism,
    explode_team_entries,
    filter_usable,
)
from courtform.schema import FAMILIES, FAMILY_GAME_KEY
from courtform.session import allow_duplicate_json_keys
from courtform.sources.parquet import with_shard
from courtform.sources.store import Store
from courtform.streaming.ledger import Ledger
from courtform.streaming.runner import start, state_folder


def start_box_assembly(
    responses: DataFrame, out: Store, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains ``assembled_box_scores`` in ``out``.

    Each row combines a team's first entry from the first usable response of every family.
    """
    allow_duplicate_json_keys(out.spark)
    state_dir = state_folder(out, "box_assembly")
    ledger = Ledger(
        f"{state_dir}/firsts",
        lambda df: first_per_key(df, FAMILY_GAME_KEY, "payload_id"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = filter_usable(decode(ensure_min_parallelism(batch_df)))
        decoded_df = decoded_df.select(
            *FAMILY_GAME_KEY, "payload_id", "fetched_at", "teams"
        )
        affected_shards = ledger.record(with_shard(decoded_df), batch_id)
        ready_at = F.max("fetched_at").alias("ready_at")
        assembled_df = pivot_families(
            explode_team_entries(affected_shards.rows), FAMILIES, "entry", ready_at
        )
        affected_shards.publish(
            with_shard(assembled_df), out.path("assembled_box_scores")
        )

    return start(
        responses.filter(F.col("family").isin(*FAMILIES)), write_batch, state_dir, every
    )
