"""Scalar expressions over game logs, games and features."""

import json
import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtform.defaults import REGULAR_SEASON_GAMES
from courtform.schema import AWAY_POINTS, AWAY_TEAM, HOME_POINTS, HOME_TEAM, MEASURES

# Home and away markers in the game log's MATCHUP column. The dot is a regex wildcard.
HOME_PATTERN = " vs. "
AWAY_PATTERN = " @ "


def parse_game_id(text: Column) -> Column:
    """Parse a zero-padded id as a long; return null unless the text is 1 to 18 digits."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; return null if invalid.

    The pattern is needed because a plain cast also accepts forms such as ``2024-10``.
    """
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def is_home_line(matchup: Column) -> Column:
    """Return whether a game log row is for the home team; false if the matchup is null."""
    return F.coalesce(matchup.rlike(f"(?s){HOME_PATTERN}"), F.lit(False))


def is_away_line(matchup: Column) -> Column:
    """Return whether a game log row is for the away team; false if the matchup is null."""
    return F.coalesce(matchup.contains(AWAY_PATTERN), F.lit(False))


def is_scored() -> Column:
    """Return whether both of a game's scores are non-null."""
    return F.col(HOME_POINTS).isNotNull() & F.col(AWAY_POINTS).isNotNull()


def is_unplayed() -> Column:
    """Return whether both of a game's scores are null."""
    return F.col(HOME_POINTS).isNull() & F.col(AWAY_POINTS).isNull()


def spread() -> Column:
    """Return home points minus away points, or null if either is null."""
    return F.col(HOME_POINTS) - F.col(AWAY_POINTS)


def winner(margin: Column) -> Column:
    """Return the home team for a positive margin, else the away team (including ties and nulls)."""
    return F.when(margin > 0, F.col(HOME_TEAM)).otherwise(F.col(AWAY_TEAM))


def playoff_flag(
    game_count: Column, regular_games: int = REGULAR_SEASON_GAMES
) -> Column:
    """Return 1 if the game count exceeds the regular-season length, else 0."""
    return (game_count > regular_games).cast("long")


def is_held_out(cutoff: date) -> Column:
    """Return whether a game is dated on or after the cutoff."""
    return F.col("GAME_DATE") >= F.lit(cutoff)


def split_name(cutoff: date) -> Column:
    """Return ``'test'`` for games on or after the cutoff, else ``'train'``."""
    return F.when(is_held_out(cutoff), "test").otherwise("train")


def difference(home: Column, away: Column) -> Column:
    """Return home minus away, treating a single null as 0; null if both are null."""
    return F.coalesce(home - away, home, 0 - away)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def nan_to_null_exprs(names: Iterable[str]) -> list[str]:
    """Build select expressions that replace NaN with null."""
    return [f"nanvl({name}, NULL) AS {name}" for name in names]


def unpack_array_exprs(array: str, names: Sequence[str]) -> list[str]:
    """Build select expressions that unpack an array into one column per element.

    Wide projections are written as SQL strings, which need one JVM call per column instead of
    several.
    """
    return [f"{array}[{index}] AS {name}" for index, name in enumerate(names)]


def pack_double_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into one array of doubles."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")


def make_unique_column_names(
    raw_names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Sanitize strings into column names that are unique ignoring case, as Spark resolves them."""
    used = {name.lower() for name in reserved}
    names = []
    for raw_name in raw_names:
        name = re.sub(r"\W", "_", raw_name) or "_"
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def literal_array(numbers: Iterable[float | None]) -> Column:
    """Build a literal array of doubles. Values must be finite or None."""
    return pack_double_array(
        "NULL" if number is None else f"{number!r}D" for number in numbers
    )


def literal_map(entries: dict, value_type: str) -> Column:
    """Build a literal map with string keys and values of the given SQL type."""
    return F.from_json(F.lit(json.dumps(entries)), f"map<string, {value_type}>")


def name_list(names: Iterable[str]) -> Column:
    """Build a literal array of column names."""
    return F.split(F.lit(",".join(names)), ",")


def family_measures() -> Column:
    """Look up the measure names for a row's ``family``; null for an unknown family."""
    measure_lists = F.array(*map(name_list, MEASURES.values()))
    return F.map_from_arrays(name_list(MEASURES), measure_lists)[F.col("family")]
