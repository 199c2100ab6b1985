"""Streaming job that updates each team's scoring form from box scores arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtform.defaults import SPANS
from courtform.functions.columns import unpack_array_exprs
from courtform.operators.box_scores import join_game_details
from courtform.operators.keyed import first_per_key, last_per_key, join_lookup
from courtform.operators.series import Series
from courtform.operators.team_games import GAME_ORDER, TEAM_SEASON_KEY
from courtform.operators.weighted_means import (
    WeightedMeanSpec,
    merge_segment_summaries,
    compute_final_means,
)
from courtform.schema import TEAM_GAME_KEY
from courtform.session import checkpoint
from courtform.sources.store import Store
from courtform.streaming.ledger import Ledger
from courtform.streaming.runner import near_batch, start, state_folder

POINTS_AVERAGING = WeightedMeanSpec("points", 1, SPANS)
MONTH_PARTITION_COLUMNS = ("season", "month")
TEAM_MONTH_KEY = [*TEAM_SEASON_KEY, "month"]
TEAM_SHARDS = 16


def start_team_form(
    box_scores_df: DataFrame, games_df: DataFrame, out: Store, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains ``team_form`` in ``out``, one row per team and season.

    A backfilled game changes the weight of every earlier game, so a running mean is not enough. The
    job stores one summary per team and month instead. Each batch recomputes the affected summaries
    without reading games from other months, then merges the summaries in the affected team shards.
    """
    state_dir = state_folder(out, "team_form")
    game_ledger = Ledger(
        f"{state_dir}/games",
        lambda df: first_per_key(df, TEAM_GAME_KEY, "row_id"),
        MONTH_PARTITION_COLUMNS,
    )
    summary_ledger = Ledger(
        f"{state_dir}/months", lambda df: last_per_key(df, TEAM_MONTH_KEY, "batch_id")
    )
    form_exprs = unpack_array_exprs("points", [f"points_form_{span}" for span in SPANS])
    last_game_exprs = [
        "n_rows AS n_games",
        "date AS last_date",
        "gameId AS last_gameId",
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = join_game_details(batch_df, near_batch(games_df, batch_df))
        dated_df = checkpoint(
            dated_df.withColumn("month", F.date_format("date", "yyyy-MM"))
        )
        history_df = game_ledger.record(dated_df, batch_id).rows
        batch_keys_df = dated_df.select(TEAM_MONTH_KEY).distinct()
        affected_games_df = checkpoint(
            join_lookup(history_df, batch_keys_df, TEAM_MONTH_KEY, "left_semi")
        )
        summaries_df = compute_final_means(
            Series.of(affected_games_df, TEAM_MONTH_KEY, GAME_ORDER), POINTS_AVERAGING
        )

        shard = F.pmod(F.xxhash64("teamTricode"), TEAM_SHARDS)
        metadata_cols = {"shard": shard, "batch_id": F.lit(batch_id).cast("long")}
        affected_shards = summary_ledger.record(
            summaries_df.withColumns(metadata_cols), batch_id
        )
        form_df = merge_segment_summaries(
            affected_shards.rows, TEAM_SEASON_KEY, ["month"], POINTS_AVERAGING
        )
        form_df = form_df.selectExpr(
            "shard", *TEAM_SEASON_KEY, *last_game_exprs, *form_exprs
        )
        affected_shards.publish(form_df, out.path("team_form"))

    points_df = box_scores_df.select(
        *TEAM_GAME_KEY, "row_id", F.array("points").alias("points")
    )
    return start(points_df, write_batch, state_dir, every)
