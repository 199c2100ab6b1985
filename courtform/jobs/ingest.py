"""Ingest the raw feed into a store of games and box scores.

Loads are incremental and idempotent: only responses missing from the store's ledger are decoded,
and only games missing from a family's table are appended. Rerunning a failed load completes it,
and rerunning a successful one is a no-op. A store does not support concurrent writers.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.defaults import MAX_FIELDS
from courtform.functions.columns import name_list
from courtform.operators.box_scores import (
    find_missing_games,
    union_families,
    get_stored_games,
)
from courtform.operators.game_log import (
    build_games_from_lines,
    filter_malformed_lines,
    filter_valid_lines,
)
from courtform.operators.keyed import first_per_key, join_lookup, union_by_name
from courtform.operators.responses import (
    decode,
    ensure_min_parallelism,
    unusable,
    filter_usable,
)
from courtform.schema import FAMILIES, FAMILY_GAME_KEY, GAME_KEY, box_table
from courtform.session import (
    allow_duplicate_json_keys,
    checkpoint,
    run_concurrently,
    release_shuffles,
)
from courtform.sources.box_rows import (
    Numbering,
    add_extra_columns,
    to_table_schema,
    assign_row_ids,
    read_rows_with_lineage,
)
from courtform.sources.parquet import (
    append_partitions,
    replace_partitions,
    collect_seasons,
    create_local_dataframe,
)
from courtform.sources.response_ledger import WAITING, ResponseLedger
from courtform.sources.store import STORED_TABLES, Store

# Called with the family and its new row count after each family is written. Passing a callback
# makes the family writes sequential instead of concurrent.
ProgressCallback = Callable[[str, int], None]


class BoxScoreLoadResult(NamedTuple):
    """The run number recorded on a load's rows, and the load's decoded candidate responses."""

    run_no: int
    responses: DataFrame


def ingest(
    feed: Store,
    store: Store,
    run_day: date,
    seasons: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Rebuild the games of each season in the game log, then load their missing box scores.

    ``options`` are passed to :func:`load_box_scores`. Returns a report with one row per season
    and family.
    """
    store.prepare(STORED_TABLES)
    with release_shuffles(store.spark):
        log_seasons = refresh_games(feed.only(seasons), store, run_day)
        responses = feed.only(log_seasons).read("payloads")
        load_result = load_box_scores(
            responses, store, store.only(log_seasons).games(), **options
        )
        return checkpoint(
            _build_load_report(store.or_empty().only(log_seasons), load_result)
        )


def refresh_games(feed: Store, store: Store, run_day: date) -> list[str]:
    """Overwrite the games of each season in the game log and return those seasons.

    The log contains both regular-season and playoff lines. Lines with an invalid id or date are
    written to ``malformed_log_lines``.
    """
    store.prepare(["games"])
    game_log = feed.read("game_log")
    seasons = collect_seasons(game_log)

    def replace_games() -> None:
        store.replace_seasons(
            "games",
            build_games_from_lines(filter_valid_lines(game_log, run_day)),
            seasons,
        )

    def replace_malformed() -> None:
        path = store.path("malformed_log_lines")
        partitions = [(season,) for season in seasons]
        replace_partitions(
            filter_malformed_lines(game_log, run_day), path, ["season"], partitions
        )

    run_concurrently(
        store.spark, lambda replace: replace(), [replace_games, replace_malformed]
    )
    return seasons


def load_box_scores(
    responses: DataFrame,
    store: Store,
    games: DataFrame | None = None,
    on_saved: ProgressCallback | None = None,
    all_fields: bool = False,
    max_fields: int = MAX_FIELDS,
) -> BoxScoreLoadResult:
    """Append the first usable response for each game missing from its family's table.

    Previously processed responses are skipped before decoding, and the rest are recorded in the
    store's ledger. If ``games`` is given, usable responses for unlisted games are deferred until
    those games are listed. Unusable responses are quarantined. With ``all_fields``, each undeclared
    field is added as a column to its family's table; if there are more than ``max_fields``, the
    load fails before appending anything. Only keys for the new responses' seasons are read from
    the store.
    """
    allow_duplicate_json_keys(store.spark)
    store.prepare()
    ledger = ResponseLedger.of(store)
    unprocessed = ledger.unhandled(
        responses.filter(F.col("family").isin(*FAMILIES)), games
    )
    decoded = checkpoint(decode(ensure_min_parallelism(unprocessed), all_fields))
    store = store.or_empty().only(collect_seasons(decoded))
    if ledger.n_runs and not store.seasons:
        return BoxScoreLoadResult(Numbering.after(store).run_no, decoded)

    with_status = checkpoint(
        _with_game_status(decoded.drop("body"), store, games, ledger.begin())
    )
    candidates = with_status.filter("held_row IS NULL AND is_listed")
    rows, run_no = assign_row_ids(
        first_per_key(filter_usable(candidates), FAMILY_GAME_KEY, "payload_id"), store
    )
    if all_fields:
        add_extra_columns(rows, store, max_fields)

    def append_family(family: str) -> None:
        extra_columns = store.extra_columns(box_table(family)) if all_fields else []
        store.append(box_table(family), to_table_schema(rows, family, extra_columns))

    writes = [
        partial(ledger.stage, _classify_responses(with_status), games),
        partial(quarantine, decoded, store),
    ]
    if on_saved is None:
        writes += [partial(append_family, family) for family in FAMILIES]
    staged, *_ = run_concurrently(store.spark, lambda write: write(), writes)
    for family in FAMILIES if on_saved else ():
        append_family(family)
        on_saved(family, to_table_schema(rows, family).count())
    ledger.commit(staged)
    return BoxScoreLoadResult(run_no, candidates)


def quarantine(responses: DataFrame, store: Store) -> None:
    """Append unusable parsed responses to the quarantine table, deduplicated by ``payload_id``."""
    existing_ids = store.or_empty().read("quarantine").select("payload_id")
    new_rows = (
        unusable(responses)
        .dropDuplicates(["payload_id"])
        .join(existing_ids, "payload_id", "left_anti")
    )
    append_partitions(new_rows, store.path("quarantine"))


def _with_game_status(
    decoded: DataFrame, store: Store, games: DataFrame | None, first_row_id: int
) -> DataFrame:
    """Flag whether each response's game ``is_listed`` and ``was_present`` at the start of the run.

    The stored state is aggregated to one row per game so the responses are shuffled only once.
    """
    stored_rows = read_rows_with_lineage(store).select(
        *FAMILY_GAME_KEY, "row_id", "payload_id"
    )
    known_games = (
        stored_rows
        if games is None
        else union_by_name([stored_rows, games.select(*GAME_KEY)])
    )
    is_listed = F.lit(True) if games is None else F.col("is_listed")
    id_columns = {"held_row": "row_id", "held_payload": "payload_id"}

    def min_by_family(name: str) -> Column:
        min_exprs = (
            f"min(if(family = '{family}', {id_columns[name]}, NULL))"
            for family in FAMILIES
        )
        return F.expr(f"array({', '.join(min_exprs)}) AS {name}")

    is_listed_agg = F.bool_or(F.isnull("family")).alias("is_listed")
    joined = join_lookup(
        decoded,
        known_games.groupBy(*GAME_KEY).agg(
            *map(min_by_family, id_columns), is_listed_agg
        ),
        GAME_KEY,
    )
    family_index = (F.array_position(name_list(FAMILIES), F.col("family")) - 1).cast(
        "int"
    )
    joined = joined.withColumns(
        {name: F.get(name, family_index) for name in id_columns}
    )
    joined = joined.withColumns(
        {"was_present": F.col("held_row") < first_row_id, "is_listed": is_listed}
    )
    return joined.fillna(False, ["was_present", "is_listed"])


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response with its outcome and the number of rows and values it adds."""
    value_count = F.size(F.array_compact(F.flatten("teams.measures")))
    with_counts = responses.withColumns(
        {"n_rows": F.size("teams"), "n_values": value_count}
    ).drop("teams")
    deduplicated = with_counts.dropDuplicates(["payload_id"])
    # Keep the payload stored by an interrupted run, even if one with a lower id has since arrived.
    chosen_payload = F.coalesce(F.min("held_payload"), F.min("payload_id")).alias(
        "chosen"
    )
    outcome = (
        F.when(F.isnotnull("reason"), "unusable")
        .when(F.col("was_present"), "present")
        .when(F.isnull("held_row") & ~F.col("is_listed"), WAITING)
        .when(F.col("payload_id") == F.col("chosen"), "loaded")
        .otherwise("repeat")
    )
    loaded_counts = {
        name: F.expr(f"if(outcome = 'loaded', {name}, 0)")
        for name in ("n_rows", "n_values")
    }
    joined = join_lookup(
        deduplicated,
        filter_usable(deduplicated).groupBy(*FAMILY_GAME_KEY).agg(chosen_payload),
        FAMILY_GAME_KEY,
    )
    return joined.withColumn("outcome", outcome).withColumns(loaded_counts)


def _build_load_report(store: Store, load_result: BoxScoreLoadResult) -> DataFrame:
    """Count already present, loaded, failed and unfetched games per season and family."""
    exploded_families = F.explode(name_list(FAMILIES))
    seasons = create_local_dataframe(
        store.spark, {"season": pa.array(store.seasons, pa.string())}
    )
    boxes = store.boxes()
    quarantined = store.read("quarantine").select(*FAMILY_GAME_KEY).distinct()
    missing = find_missing_games(
        store.games().select(*GAME_KEY), get_stored_games(boxes)
    )

    def tag_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select("season", "family", F.lit(kind).alias("kind"))

    def count_kind(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    tagged_dfs = [
        tag_rows(seasons.withColumn("family", exploded_families), "season"),
        tag_rows(store.games().withColumn("family", exploded_families), "game"),
        tag_rows(missing, "missing"),
        tag_rows(
            filter_usable(load_result.responses).select(*FAMILY_GAME_KEY).distinct(),
            "loaded",
        ),
        tag_rows(missing.join(quarantined, FAMILY_GAME_KEY, "left_semi"), "failed"),
        tag_rows(union_families(boxes), "row"),
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy("season", "family")
        .agg(
            count_kind("game").alias("n_games"),
            (count_kind("game") - count_kind("missing") - count_kind("loaded")).alias(
                "n_present"
            ),
            count_kind("loaded").alias("n_loaded"),
            count_kind("failed").alias("n_failed"),
            (count_kind("missing") - count_kind("failed")).alias("n_unfetched"),
            count_kind("row").alias("rows_after"),
        )
    )
