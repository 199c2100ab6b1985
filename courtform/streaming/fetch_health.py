"""Hourly feed health metrics: retries, unusable responses and requests that exhausted retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtform.defaults import MAX_ATTEMPTS
from courtform.operators.responses import ensure_min_parallelism, parse_bodies
from courtform.session import allow_duplicate_json_keys
from courtform.sources.store import Store
from courtform.streaming.ledger import Ledger
from courtform.streaming.runner import start, state_folder

SECONDS_PER_HOUR = 3_600
HOURS_PER_PERIOD = 7 * 24


def start_fetch_health(
    responses: DataFrame, out: Store, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains ``fetch_health`` in ``out``, deduplicating responses."""
    allow_duplicate_json_keys(out.spark)
    state_dir = state_folder(out, "fetch_health")
    ledger = Ledger(f"{state_dir}/outcomes", lambda df: df.distinct(), ["period"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        epoch_hour = F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_HOUR)
        outcomes_df = parse_bodies(ensure_min_parallelism(batch_df)).select(
            "payload_id",
            "family",
            "attempt",
            F.isnotnull("reason").alias("unusable"),
            F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR).alias("hour_start"),
            F.floor(epoch_hour / HOURS_PER_PERIOD).alias("period"),
        )
        affected_periods = ledger.record(outcomes_df, batch_id)
        affected_periods.publish(
            _aggregate_by_hour(affected_periods.rows), out.path("fetch_health")
        )

    return start(responses, write_batch, state_dir, every)


def _aggregate_by_hour(outcomes_df: DataFrame) -> DataFrame:
    attempt = F.col("attempt")
    is_unusable = F.col("unusable")
    return outcomes_df.groupBy("period", "family", "hour_start").agg(
        F.count("*").alias("n_responses"),
        F.count_if(attempt > 1).alias("n_retries"),
        F.count_if(is_unusable).alias("n_unusable"),
        F.count_if(is_unusable & (attempt >= MAX_ATTEMPTS)).alias("n_gave_up"),
        (F.count_if(is_unusable) / F.count("*")).alias("failure_share"),
    )
