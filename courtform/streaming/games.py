"""Streaming job that builds games from home and away log rows, which may arrive far apart."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtform.operators.game_log import (
    first_deliveries,
    build_games_from_lines,
    filter_valid_lines,
)
from courtform.sources.files import exists
from courtform.sources.parquet import with_shard
from courtform.sources.store import Store
from courtform.streaming.ledger import Ledger
from courtform.streaming.runner import start, state_folder


def start_game_pairing(
    game_log_df: DataFrame, out: Store, run_date: date, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains ``games`` in ``out``.

    A late log row can complete, update or retract a game. Shards are rebuilt only from the rows this
    job has processed, so it rejects a games table written by another job. A batch ingest can resume
    from its output.
    """
    state_dir = state_folder(out, "game_pairing")
    if exists(out.spark, out.path("games")) and not exists(out.spark, state_dir):
        raise ValueError(f"{out.path('games')} was written by another job")
    ledger = Ledger(f"{state_dir}/lines", first_deliveries)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_shards = ledger.record(with_shard(batch_df), batch_id)
        affected_shards.publish(
            with_shard(build_games_from_lines(affected_shards.rows)), out.path("games")
        )

    return start(
        filter_valid_lines(game_log_df, run_date), write_batch, state_dir, every
    )
