"""Combine the box-score families with each other and with the games table.

The key ``(season, gameId, teamTricode)`` is not unique in the stored tables. Unless noted
otherwise, deduplication keeps the first stored row, the one with the lowest ``row_id``.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import family_measures, name_list, pack_double_array
from courtform.operators.keyed import first_per_key, join_lookup, union_by_name
from courtform.schema import (
    FAMILIES,
    FAMILY_GAME_KEY,
    GAME_KEY,
    MEASURES,
    TEAM_GAME_KEY,
)

BoxScoreTables = Mapping[str, DataFrame]


def deduplicate_box_scores(box: DataFrame, *measures: str) -> DataFrame:
    """Return the key, ``row_id`` and given measures of the first stored row for each box score."""
    return first_per_key(
        box.select(*TEAM_GAME_KEY, "row_id", *measures), TEAM_GAME_KEY, "row_id"
    )


def join_game_details(
    df: DataFrame, games: DataFrame, *game_cols: Column | str
) -> DataFrame:
    """Join the game ``date`` and ``game_cols`` onto each row, dropping rows with no matching game."""
    return df.join(
        games.select(*GAME_KEY, F.col("GAME_DATE").alias("date"), *game_cols), GAME_KEY
    )


def union_families(
    boxes: BoxScoreTables, *extra_cols: str, measures: Mapping = MEASURES
) -> DataFrame:
    """Union all families, tagging each row with its ``family`` and packing a ``measures`` array."""
    return union_by_name(
        box.select(
            *TEAM_GAME_KEY,
            "row_id",
            *extra_cols,
            F.lit(family).alias("family"),
            pack_double_array(measures[family]).alias("measures"),
        )
        for family, box in boxes.items()
    )


def family_presence_flags(families: Iterable[str]) -> list[Column]:
    """Return aggregates, aliased by family, that flag whether a group of unioned rows contains it."""
    return [F.bool_or(F.col("family") == family).alias(family) for family in families]


def pivot_families(
    unioned: DataFrame, families: Iterable[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per key with one measure array per family, dropping keys that lack a family.

    A single aggregation both selects each family's first row by ``order_col`` and pivots, so the
    data is shuffled once and duplicate keys cannot fan out.
    """
    families = list(families)
    family_aggs = [
        F.min_by("measures", F.when(F.col("family") == family, F.col(order_col))).alias(
            family
        )
        for family in families
    ]
    return (
        unioned.groupBy(*TEAM_GAME_KEY)
        .agg(*family_aggs, *extra_aggs)
        .dropna(subset=families)
    )


def get_complete_box_scores(
    boxes: BoxScoreTables,
    games: DataFrame | None = None,
    by: Sequence[str] = (),
    game_cols: Sequence[str] = (),
    **arrays: Sequence[str],
) -> DataFrame:
    """Return deduplicated box scores for the keys present in all the given families.

    Each keyword in ``arrays`` becomes an array column of the listed measures; other measures are
    not read. If ``games`` is given, only keys with a matching game are kept, along with its
    ``date`` and ``game_cols``. These are joined to the key columns alone and then unioned like an
    extra family, which avoids another shuffle of the wide rows.

    Set ``by`` to partition the single shuffle on a subset of the key, so that a downstream window
    over those columns can reuse the partitioning.
    """
    required = dict.fromkeys(name for names in arrays.values() for name in names)
    measures_by_family = {
        family: [name for name in required if name in MEASURES[family]]
        for family in boxes
    }
    unioned = union_families(boxes, measures=measures_by_family)
    if games is not None:
        keys = next(iter(boxes.values())).select(*TEAM_GAME_KEY)
        unioned = union_by_name([unioned, join_game_details(keys, games, *game_cols)])
    if by:
        unioned = unioned.repartition(*by)
    if games is None:
        pivoted = pivot_families(unioned, boxes, "row_id")
    else:
        game_aggs = (F.any_value(name, True).alias(name) for name in game_cols)
        pivoted = pivot_families(
            unioned, boxes, "row_id", F.min("date").alias("date"), *game_aggs
        )
        pivoted = pivoted.filter(F.isnotnull("date"))

    array_cols = {
        array: _select_measures(names, measures_by_family)
        for array, names in arrays.items()
    }
    return pivoted.withColumns(array_cols).drop(*boxes)


def join_distinct_versions(boxes: BoxScoreTables) -> DataFrame:
    """Return every combination of the families' distinct versions of each box score.

    Exact duplicates are dropped before the join, so only conflicting rows fan out. A sort-merge
    join is forced because the planner estimates an array's size as a single value and could
    otherwise choose a broadcast.
    """
    versions = [
        box.select(
            *TEAM_GAME_KEY, pack_double_array(MEASURES[family]).alias(family)
        ).distinct()
        for family, box in boxes.items()
    ]
    return reduce(
        lambda left, right: left.join(right.hint("merge"), TEAM_GAME_KEY), versions
    )


def get_stored_games(boxes: BoxScoreTables) -> DataFrame:
    """Return the distinct game and family pairs that have at least one stored row."""
    return union_families(boxes).select(*FAMILY_GAME_KEY).distinct()


def find_missing_games(games: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Return one row per game and ``family`` missing from the output of :func:`get_stored_games`."""
    expected_games = games.withColumn("family", F.explode(name_list(FAMILIES)))
    return expected_games.join(stored_games, FAMILY_GAME_KEY, "left_anti")


def find_conflicting_keys(boxes: BoxScoreTables) -> DataFrame:
    """Return the keys with conflicting duplicates. Only keys and measure hashes are shuffled."""

    def hash_measures(family: str) -> DataFrame:
        # xxhash64 skips nulls, so replace them with NaN to preserve each value's position.
        values = ", ".join(
            f"coalesce({name}, double('NaN'))" for name in MEASURES[family]
        )
        version_hash = F.expr(f"xxhash64({values}) AS version")
        return boxes[family].select(
            *TEAM_GAME_KEY, F.lit(family).alias("family"), version_hash
        )

    return (
        union_by_name(map(hash_measures, boxes))
        .groupBy(*TEAM_GAME_KEY, "family")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("version") < F.max("version")).alias("differ"),
        )
        .filter("differ")
        .drop("differ")
    )


def summarize_duplicate_keys(boxes: BoxScoreTables) -> DataFrame:
    """Summarize each family's duplicate keys and the measures on which their rows differ."""
    key_cols = [*TEAM_GAME_KEY, "family"]
    unioned = union_families(boxes)
    duplicate_keys = unioned.groupBy(*key_cols).count().filter(F.col("count") > 1)
    versions = (
        join_lookup(unioned, duplicate_keys, key_cols, "left_semi")
        .groupBy(*key_cols, "measures")
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
    )
    # In Spark, NaN equals itself and sorts last, so it works as a null sentinel in min and max.
    max_measures = max(len(MEASURES[family]) for family in boxes)
    values = [
        f"coalesce(get(measures, {index}), double('NaN'))"
        for index in range(max_measures)
    ]
    diff_flags = F.expr(
        f"array({', '.join(f'min({value}) != max({value})' for value in values)})"
    )
    differing_measures = F.filter(
        family_measures(), lambda _, index: F.col("differs")[index]
    )
    return (
        versions.groupBy("family", "season", "gameId", "teamTricode")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("n_versions"),
            diff_flags.alias("differs"),
        )
        .withColumn("differing", F.array_join(F.sort_array(differing_measures), ","))
        .drop("differs")
    )


def _select_measures(
    names: Sequence[str], measures_by_family: Mapping[str, Sequence[str]]
) -> Column:
    """Build an array of the named measures from the per-family arrays.

    Adjacent measures are extracted as a single slice, because indexing each element separately
    generates code that is too large to compile.
    """
    positions = {
        name: (family, i)
        for family in measures_by_family
        for i, name in enumerate(measures_by_family[family])
    }
    offsets = (
        (positions[name][0], positions[name][1] - index)
        for index, name in enumerate(names)
    )
    slices, start = [], 1
    for (family, offset), run in groupby(offsets):
        slices.append(F.slice(family, start + offset, length := len(list(run))))
        start += length
    return F.concat(*slices) if slices else pack_double_array([])
