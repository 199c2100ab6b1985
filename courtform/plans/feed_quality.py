"""Data quality checks on the raw feed's game log rows and box score responses."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import RUN_DAY
from courtform.functions.columns import family_measures, playoff_flag
from courtform.functions.json_values import json_number
from courtform.operators.game_log import (
    first_deliveries,
    pair_lines,
    find_rejected_lines,
    filter_valid_lines,
)
from courtform.operators.keyed import join_lookup
from courtform.operators.responses import (
    ensure_min_parallelism,
    parse_bodies,
    find_recovered_games,
    extract_statistics,
    unusable,
    filter_usable,
)
from courtform.operators.series import Series, position
from courtform.schema import FAMILY_GAME_KEY, GAME_KEY
from courtform.session import allow_duplicate_json_keys, checkpoint
from courtform.sources.parquet import write_table
from courtform.sources.store import Store, get_output_store


def team_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each game log row's team abbreviation against the teams table.

    ``status`` is ``same``, ``different`` or ``unknown``. Abbreviations are downstream join keys, so
    a renamed or unregistered team should be caught before its history is split across two keys.
    """
    feed = Store(spark, data_dir)
    log_rows = (
        feed.read("game_log")
        .select("ingest_seq", "TEAM_ID", "TEAM_ABBREVIATION")
        .distinct()
    )
    teams = feed.read("teams").select(F.col("id").alias("TEAM_ID"), "abbreviation")
    status = (
        F.when(F.isnull("abbreviation"), "unknown")
        .when(F.col("abbreviation") == F.col("TEAM_ABBREVIATION"), "same")
        .otherwise("different")
    )
    return join_lookup(log_rows, teams, ["TEAM_ID"]).withColumn("status", status)


def game_log_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Write and return the rejected game log rows with their rejection reasons.

    ``reason`` is the first match among ``bad_id``, ``bad_date``, ``run_day``, ``repeat``
    (``revised`` if its points differ from the first ingested row), ``no_role`` and ``unpaired``.
    """
    rejects = find_rejected_lines(Store(spark, data_dir).read("game_log"), run_day)
    return write_table(
        rejects, get_output_store(spark, out_dir, "rejects").path("game_log_rejects")
    )


def playoff_flag_audit(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare the inferred playoff flag with the game log's season type.

    Box scores do not identify playoff games, so the flag is inferred from the game count.
    Regular-season rows flagged 1 and playoff rows flagged 0 are misclassified.
    """
    game_log = Store(spark, data_dir).read("game_log")
    team_col = "TEAM_ABBREVIATION"
    pairs = pair_lines(first_deliveries(filter_valid_lines(game_log, run_day)))
    log_rows = pairs.select(*GAME_KEY, F.inline(F.array("home", "away")))
    series = Series.of(
        log_rows,
        [team_col, "season"],
        ["date", "gameId", "ingest_seq"],
        sized_by=game_log,
    )
    return (
        series.looking_back(game_count=position())
        .rows()
        .groupBy(
            "season", "season_type", playoff_flag(F.col("game_count")).alias("playoff")
        )
        .agg(
            F.count("*").alias("n_team_games"),
            F.count_distinct(team_col).alias("n_teams"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def payload_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine unusable responses, flagging those recovered by another fetch of the box score.

    The output table also includes the raw response bodies.
    """
    allow_duplicate_json_keys(spark)
    parsed = parse_bodies(
        ensure_min_parallelism(Store(spark, data_dir).read("payloads"))
    )
    rejected_body = F.when(F.isnotnull("reason"), F.col("body"))
    classified = checkpoint(parsed.drop("entries").withColumn("body", rejected_body))
    recovered_games = find_recovered_games(classified)
    rejects = join_lookup(
        unusable(classified).dropDuplicates(["payload_id"]),
        recovered_games,
        FAMILY_GAME_KEY,
    )
    path = get_output_store(spark, out_dir, "quarantine").path("payload_quarantine")
    return write_table(rejects.fillna({"recovered": False}), path).select(
        "payload_id",
        "family",
        "season",
        "gameId",
        "attempt",
        "reason",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("body_bytes"),
        "recovered",
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each declared or new field is present and numeric, per family and season.

    Loads read only the declared measures and convert anything else to null, so schema drift in the
    feed would otherwise go undetected.
    """

    def flag_numeric_fields(entry: Column) -> Column:
        """Return (field, is numeric) pairs, plus a null sentinel used to count the entry itself."""
        numeric_flags = F.transform_values(
            extract_statistics(entry), lambda _, x: json_number(x).isNotNull()
        )
        return F.array_append(F.map_entries(numeric_flags), None)

    allow_duplicate_json_keys(spark)
    parsed = parse_bodies(
        ensure_min_parallelism(Store(spark, data_dir).read("payloads")), all_fields=True
    )
    fields = F.flatten(F.transform("entries", flag_numeric_fields)).alias("fields")
    responses = filter_usable(parsed).select(
        "payload_id", "family", "season", "fetched_at", fields
    )
    field_counts = checkpoint(
        responses.dropDuplicates(["payload_id"])
        .withColumn("pair", F.explode("fields"))
        .groupBy("family", "season", F.col("pair.key").alias("field"))
        .agg(
            F.count("*").alias("n_present"),
            F.count_if("pair.value").alias("n_numeric"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    entry_counts = field_counts.filter("field IS NULL").selectExpr(
        "family", "season", "n_present AS n_entries"
    )
    declared = entry_counts.select(
        "family", "season", F.explode(family_measures()).alias("field")
    )
    declared = declared.withColumn("declared", F.lit(True))
    all_fields = declared.join(
        field_counts.dropna(subset="field"), ["family", "season", "field"], "full"
    )
    return (
        join_lookup(all_fields, entry_counts, ["family", "season"])
        .fillna({"declared": False, "n_present": 0, "n_numeric": 0})
        .select(*declared.columns, "n_entries", "n_present", "n_numeric", "first_seen")
    )
