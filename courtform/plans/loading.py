"""Feed ingestion plans. Each runs on a copy of the store and returns the data it wrote."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import MAX_FIELDS, RUN_DAY
from courtform.functions.columns import spread
from courtform.jobs.backlog import find_missing_box_scores
from courtform.jobs.corrections import merge_corrections, stack_new_fields
from courtform.jobs.exchange import export_games, read_exported_games
from courtform.jobs.ingest import ingest, load_box_scores, refresh_games
from courtform.jobs.repair import repair_store
from courtform.operators.box_scores import (
    deduplicate_box_scores,
    find_missing_games,
    get_stored_games,
)
from courtform.schema import MEASURES, TEAM_GAME_KEY
from courtform.sources.box_rows import (
    summarize_loaded_games,
    read_rows_with_extras,
    read_rows_with_lineage,
)
from courtform.sources.parquet import write_table
from courtform.sources.response_ledger import ResponseLedger
from courtform.sources.store import BOX_TABLES, Store, get_output_store

TRADITIONAL_MEASURES = MEASURES["traditional"]
EARLIER_LOAD_TIMES = (
    datetime(2026, 2, 1, tzinfo=UTC),
    datetime(2026, 3, 5, tzinfo=UTC),
)


def ingest_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Ingest every season in the game log and report game counts by load status for each family.

    Each game is already present, newly loaded, failed (no usable response) or unfetched. The last
    two counts show what still needs to be fetched.
    """
    feed = Store(spark, data_dir)
    return ingest(
        feed, feed.copy_to(get_output_store(spark, out_dir, "store")), run_day
    )


def ingest_all_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Ingest like :func:`ingest_season` but keep every field; return all five family tables' rows.

    Each undeclared field is stored in its own column. The result lists each row's undeclared fields
    in byte order, with their numeric or string values. A second call with the same ``out_dir``
    loads into the same store.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"), mode="ignore")
    ingest(feed, store, run_day, all_fields=True, max_fields=max_fields)
    return read_rows_with_extras(store)


def season_games_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Overwrite the seasons present in the game log and return the refreshed games table.

    The log is the source of truth for those seasons: provisional scores are updated, and stored
    games that are no longer in the log are deleted. Other seasons are unchanged.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"), ["games"])
    refresh_games(feed, store, run_day)
    return store.games()


def box_scores_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load raw responses into the five family tables and return the appended rows.

    Only games missing from a family's table are loaded, so the job can run after every batch.
    ``measures`` follows the family's order in :data:`courtform.schema.MEASURES`.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"), BOX_TABLES)
    load_result = load_box_scores(feed.read("payloads"), store)
    appended = read_rows_with_lineage(store).filter(
        F.col("run_no") == load_result.run_no
    )
    return appended.select("family", "season", "gameId", "teamTricode", "measures")


def box_load_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier_load_times: Sequence[datetime] = EARLIER_LOAD_TIMES,
) -> DataFrame:
    """Load the feed as of each earlier load time, then in full, and return each response's outcome.

    The outcome is ``unusable``, ``present`` (game stored before the run), ``loaded`` or ``repeat``
    (duplicate of a response loaded in the same run). Each run parses only unprocessed responses.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"), BOX_TABLES)
    for load_time in earlier_load_times:
        load_box_scores(
            feed.read("payloads").filter(F.col("fetched_at") < load_time), store
        )
    load_box_scores(feed.read("payloads"), store)
    return ResponseLedger.of(store).outcomes()


def ingest_first_load_resumed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Simulate failure recovery: abort the initial load after one family is saved, then rerun it.

    Return each stored game with the run that loaded it.
    """

    def abort_after_save(family: str, n_rows: int) -> None:
        if n_rows:
            raise InterruptedError(f"stopped after saving {family}")

    feed = Store(spark, data_dir)
    store = get_output_store(spark, out_dir, "store")
    with suppress(InterruptedError):
        ingest(feed, store, run_day, on_saved=abort_after_save)
    ingest(feed, store, run_day)
    return summarize_loaded_games(store).drop("payload_id")


def missing_box_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the games to fetch: stored games missing from each family's table."""
    store = Store(spark, data_dir)
    missing = find_missing_games(store.games(), get_stored_games(store.boxes()))
    path = get_output_store(spark, out_dir, "work-list").path("missing_box_scores")
    return write_table(
        missing.select("gameId", "family", "season", "GAME_DATE"), path, ["family"]
    )


def box_score_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Ingest the feed and return the box scores that are still missing, with the state of each.

    ``unfetched``, ``failing`` and ``gave_up`` need a successful fetch. ``no_game`` means responses
    are pending until the game appears in the log. ``unplayed`` needs no action yet.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"))
    ingest(feed, store, run_day)
    return find_missing_box_scores(store)


def box_store_new_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Union stored and newly fetched traditional box scores into one table with a merged schema.

    The output table has a column for every field in the responses. Of the undeclared fields, only
    ``minutes`` and ``pointsBench`` are returned.
    """
    feed = Store(spark, data_dir)
    extra_field_types = {"minutes": "string", "pointsBench": "double"}
    stored = feed.box("traditional")
    combined = stack_new_fields(
        feed.read("payloads"), stored, "traditional", extra_field_types, max_fields
    )
    path = get_output_store(spark, out_dir, "widened").path(
        "box_traditional_all_fields"
    )
    written = write_table(combined, path, by=["season"])
    return written.select("origin", *stored.columns, *extra_field_types)


def box_corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each game's latest response into the traditional box scores and return the result.

    Incremental loads skip stored games, so corrections are applied here. ``action`` is
    ``inserted``, ``updated`` or ``unchanged``.
    """
    feed = Store(spark, data_dir)
    store = feed.copy_to(get_output_store(spark, out_dir, "store"), ["box_traditional"])
    changes = merge_corrections(feed.read("payloads"), store, "traditional")
    merged = deduplicate_box_scores(
        store.box("traditional"), *TRADITIONAL_MEASURES
    ).join(changes, TEAM_GAME_KEY, "left")
    action = F.coalesce("action", F.lit("unchanged")).alias("action")
    return merged.select(
        "season", "gameId", "teamTricode", action, *TRADITIONAL_MEASURES
    )


def box_store_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a store with one row per family, game and team; return each source row with its action.

    Rows marked ``kept`` or ``repaired`` form the new store. Rows marked ``no_game``, ``no_team`` or
    ``repeat`` are rejected.
    """
    audit_rows = repair_store(
        Store(spark, data_dir), get_output_store(spark, out_dir, "repaired")
    )
    return audit_rows.select(
        "family", "row_id", "action", "season", "gameId", "teamTricode", "measures"
    )


def games_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all games to indexed CSV, read them back and add the spread.

    The export is intended for notebooks; reading it back shows that the round trip is lossless.
    ``row_index`` is a game's position within its season.
    """
    export_dir = get_output_store(spark, out_dir, "export").folder
    export_games(Store(spark, data_dir).games(), export_dir)
    games = read_exported_games(spark, export_dir)
    other_columns = [name for name in games.columns if name != "gameId"]
    return games.select("gameId", *other_columns, spread().alias("spread"))
