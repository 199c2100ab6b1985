"""Transform the feed's game log, which has one line per team and delivery, into one row per game."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import (
    is_away_line,
    is_home_line,
    parse_date,
    parse_game_id,
)
from courtform.operators.keyed import first_per_key, join_lookup
from courtform.schema import AWAY_POINTS, AWAY_TEAM, GAME_KEY, HOME_POINTS, HOME_TEAM

LINE_KEY = [*GAME_KEY, "TEAM_ID"]


def parse_log(game_log: DataFrame, run_date: date) -> DataFrame:
    """Add ``gameId``, ``date``, home/away flags and, for invalid lines, a ``fault`` code."""
    parsed = game_log.withColumns(
        {
            "gameId": parse_game_id(F.col("GAME_ID")),
            "date": parse_date(F.col("GAME_DATE")),
            "is_home": is_home_line(F.col("MATCHUP")),
            "is_away": is_away_line(F.col("MATCHUP")),
        }
    )
    fault = (
        F.when(F.isnull("gameId"), "bad_id")
        .when(F.isnull("date"), "bad_date")
        .when(F.col("date") == F.lit(run_date), "run_day")
    )
    return parsed.withColumn("fault", fault)


def filter_valid_lines(game_log: DataFrame, run_date: date) -> DataFrame:
    """Keep lines with a valid ID and date, excluding games on ``run_date``, which may be unfinished."""
    detail_cols = [
        "date",
        "season_type",
        "TEAM_ABBREVIATION",
        "PTS",
        "is_home",
        "is_away",
    ]
    return (
        parse_log(game_log, run_date)
        .filter(F.isnull("fault"))
        .select(*LINE_KEY, "ingest_seq", *detail_cols)
    )


def filter_malformed_lines(game_log: DataFrame, run_date: date) -> DataFrame:
    """Return the raw lines whose ID or date cannot be parsed, with their ``fault`` code."""
    parsed = parse_log(game_log, run_date)
    return parsed.filter(F.col("fault").isin("bad_id", "bad_date")).select(
        *game_log.columns, "fault"
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by game and team, keeping the earliest ingested."""
    return first_per_key(lines, LINE_KEY, "ingest_seq")


def pair_lines(lines: DataFrame) -> DataFrame:
    """Pair the ``home`` and ``away`` lines of games with exactly one of each and matching dates.

    Counting the roles in an aggregation instead of a self-join avoids fan-out when many lines
    share a game ID.
    """
    line = F.struct("date", "ingest_seq", "season_type", "TEAM_ABBREVIATION", "PTS")

    def get_unique_line(role_col: str) -> Column:
        return F.when(
            F.count_if(role_col) == 1, F.any_value(F.when(F.col(role_col), line), True)
        )

    pairs = lines.groupBy(*GAME_KEY).agg(
        get_unique_line("is_home").alias("home"),
        get_unique_line("is_away").alias("away"),
    )
    return pairs.filter(F.col("home.date") == F.col("away.date"))


def build_games_from_lines(lines: DataFrame) -> DataFrame:
    """Build rows of the games table from valid lines, which may contain duplicates."""
    return pair_lines(first_deliveries(lines)).select(
        "season",
        "gameId",
        F.col("home.date").alias("GAME_DATE"),
        F.col("home.TEAM_ABBREVIATION").alias(HOME_TEAM),
        F.col("home.PTS").alias(HOME_POINTS),
        F.col("away.TEAM_ABBREVIATION").alias(AWAY_TEAM),
        F.col("away.PTS").alias(AWAY_POINTS),
    )


def find_rejected_lines(game_log: DataFrame, run_date: date) -> DataFrame:
    """Return each distinct line excluded from the games table, with the first matching ``reason``."""
    deduplicated = first_deliveries(filter_valid_lines(game_log, run_date))
    first_lines = deduplicated.select(
        *LINE_KEY, F.struct("ingest_seq", "PTS").alias("first")
    )
    paired_games = pair_lines(deduplicated).select(
        *GAME_KEY, F.lit(True).alias("paired")
    )
    lines = parse_log(game_log.dropDuplicates(["ingest_seq"]), run_date)
    duplicate_reason = F.when(F.equal_null("PTS", "first.PTS"), "repeat").otherwise(
        "revised"
    )
    reason = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("ingest_seq") > F.col("first.ingest_seq"), duplicate_reason)
        .when(~F.col("is_home") & ~F.col("is_away"), "no_role")
        .when(F.isnull("paired"), "unpaired")
    )
    return (
        join_lookup(join_lookup(lines, first_lines, LINE_KEY), paired_games, GAME_KEY)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .select(
            "ingest_seq",
            "reason",
            "season",
            "GAME_ID",
            "TEAM_ID",
            "GAME_DATE",
            "MATCHUP",
        )
    )
