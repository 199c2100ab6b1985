"""Parse and validate the feed's raw box-score responses.

A body is usable if it is a single JSON object whose ``teams`` is a non-empty array of objects, each
with a string ``teamTricode``. Missing or malformed ``statistics`` do not make it unusable. For
duplicate keys within an object, see :func:`courtform.session.allow_duplicate_json_keys`.

Bodies can be large, so jobs decode them in the scan stage and shuffle only the decoded output.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import family_measures
from courtform.functions.json_values import READERS, json_number, json_string
from courtform.schema import FAMILY_GAME_KEY, MEASURES, SCHEMAS, TEAM_GAME_KEY

TEAM_CODES_SCHEMA = "array<struct<teamTricode: variant>>"
JSON_OBJECT_SCHEMA = "map<string, variant>"

# Names of the map columns that hold a decoded entry's undeclared fields, keyed by value type.
EXTRA_COLUMNS_BY_TYPE = {"double": "extra_numbers", "string": "extra_texts"}

# Target number of response keys aggregated per task.
KEYS_PER_TASK = 500_000


def ensure_min_parallelism(responses: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores; decoding costs far more than reading."""
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= parallelism:
        return responses
    return responses.repartition(parallelism)


def parse_bodies(responses: DataFrame, all_fields: bool = False) -> DataFrame:
    """Add each body's parsed ``entries`` and a rejection ``reason``, which is null if it is usable.

    With ``all_fields``, each entry is a map of all its fields; otherwise it has only the team code.
    """
    body = F.col("body")
    document = F.col("_document")
    entries = F.col("entries")

    # The parser stops after the first JSON value. To reject trailing content, parse `[body, hash]`
    # and check that the hash is the second element.
    sentinel = F.xxhash64(body)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(document, "$[1]", "long").eqNullSafe(sentinel)
    is_object = F.ltrim(body, F.lit(" \t\r\n")).startswith("{")
    teams = F.try_variant_get(
        document,
        "$[0].teams",
        f"array<{JSON_OBJECT_SCHEMA}>" if all_fields else TEAM_CODES_SCHEMA,
    )
    has_missing_code = F.exists(
        entries, lambda entry: json_string(entry["teamTricode"]).isNull()
    )
    reason = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(~(is_single_value & is_object), "not_json")
        .when(entries.isNull() | (F.size(entries) == 0), "no_teams")
        .when(has_missing_code, "no_code")
    )
    return (
        responses.withColumn("_document", _prevent_inlining(wrapped_json))
        .withColumn("entries", _prevent_inlining(teams))
        .withColumn("reason", reason)
        .drop("_document")
    )


def extract_statistics(entry: Column) -> Column:
    """Return the ``statistics`` of an entry parsed with ``all_fields`` as a map, empty if missing."""
    statistics = F.try_variant_get(entry["statistics"], "$", JSON_OBJECT_SCHEMA)
    return F.coalesce(statistics, F.create_map().cast(JSON_OBJECT_SCHEMA))


def decode(responses: DataFrame, all_fields: bool = False) -> DataFrame:
    """Decode usable bodies into ``teams``: each team's code and its family's ``measures`` in order.

    Missing or non-numeric measures are null. Unusable responses keep their ``body`` and get a
    ``reason`` instead. With ``all_fields``, an entry's top-level fields are included too, with
    statistics taking precedence on name conflicts, and undeclared fields go into the map columns
    in ``EXTRA_COLUMNS_BY_TYPE``.
    """
    family_cases = " ".join(
        f"WHEN '{family}' THEN {_parse_teams_sql(family)}" for family in MEASURES
    )
    teams = (
        _parse_all_fields() if all_fields else F.expr(f"CASE family {family_cases} END")
    )
    is_usable = F.isnull("reason")
    decoded_cols = {
        "teams": F.when(is_usable, teams),
        "body": F.when(~is_usable, F.col("body")),
    }
    return parse_bodies(responses, all_fields).withColumns(decoded_cols).drop("entries")


def filter_usable(responses: DataFrame) -> DataFrame:
    """Keep the parsed or decoded responses that passed validation."""
    return responses.filter(F.isnull("reason")).drop("reason", "body")


def unusable(responses: DataFrame) -> DataFrame:
    """Return the parsed or decoded responses that failed validation, in the quarantine schema."""
    return responses.filter(F.isnotnull("reason")).select(*SCHEMAS["quarantine"].names)


def find_recovered_games(responses: DataFrame) -> DataFrame:
    """Find the family-game keys that have both usable and unusable parsed ``responses``.

    The shuffled keys take up very few bytes, so tasks are sized by row count instead.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(responses.count() / KEYS_PER_TASK))
    keys = responses.select(*FAMILY_GAME_KEY, F.isnull("reason").alias("is_usable"))
    by_game = keys.repartition(n_partitions, *FAMILY_GAME_KEY).groupBy(*FAMILY_GAME_KEY)
    return by_game.agg(F.expr("min(is_usable) < max(is_usable) AS recovered")).filter(
        "recovered"
    )


def deduplicate_team_entries(decoded: DataFrame) -> DataFrame:
    """Deduplicate each response's entries by team code, keeping the first occurrence."""
    team_codes = F.col("teams.teamTricode")
    unique_teams = F.filter(
        "teams",
        lambda team, index: F.array_position(team_codes, team.teamTricode) == index + 1,
    )
    return decoded.withColumn("teams", unique_teams)


def explode_team_entries(decoded: DataFrame) -> DataFrame:
    """Explode ``teams`` into one row per entry, with its index (``entry``), code and measures."""
    entries = decoded.select("*", F.posexplode("teams").alias("entry", "_team"))
    return entries.select("*", "_team.*").drop("teams", "_team")


def _parse_teams_sql(family: str) -> str:
    """Build SQL to parse a body with the family's declared schema, nulling non-finite numbers."""
    fields = ", ".join(f"{name}: double" for name in MEASURES[family])
    schema = f"teams array<struct<teamTricode: string, statistics: struct<{fields}>>>"
    values = ", ".join(f"team.statistics.{name}" for name in MEASURES[family])
    measures = (
        f"transform(array({values}), x -> if(abs(x) < double('Infinity'), x, NULL))"
    )
    team = f"struct(team.teamTricode AS teamTricode, {measures} AS measures)"
    return f"transform(from_json(body, '{schema}').teams, team -> {team})"


def _parse_all_fields() -> Column:
    def is_undeclared(name: Column, _: Column) -> Column:
        family_cases = (
            F.when(
                F.col("family") == family,
                ~name.isin("row_id", *TEAM_GAME_KEY, *measures),
            )
            for family, measures in MEASURES.items()
        )
        return F.coalesce(*family_cases)

    def merge_fields(entry: Column) -> Column:
        fields = F.map_zip_with(
            entry,
            extract_statistics(entry),
            lambda _, top_level, stat: F.nvl(stat, top_level),
        )
        return F.struct(
            entry["teamTricode"].cast("string").alias("code"), fields.alias("fields")
        )

    def with_undeclared(entry: Column) -> Column:
        return entry.withField(
            "undeclared", F.map_filter(entry["fields"], is_undeclared)
        )

    def build_team_struct(entry: Column) -> Column:
        fields = entry["fields"]
        measures = F.transform(
            family_measures(), lambda name: json_number(fields[name])
        )
        finite_measures = F.transform(
            measures, lambda value: F.when(F.abs(value) < math.inf, value)
        )
        undeclared = entry["undeclared"]

        def extract_extras(reader: Callable[[Column], Column]) -> Column:
            values = F.transform_values(undeclared, lambda _, value: reader(value))
            return F.map_filter(values, lambda _, value: value.isNotNull())

        extras = (
            extract_extras(READERS[dtype]).alias(name)
            for dtype, name in EXTRA_COLUMNS_BY_TYPE.items()
        )
        return F.struct(
            entry["code"].alias("teamTricode"),
            finite_measures.alias("measures"),
            *extras,
        )

    return F.transform(
        F.transform(F.transform("entries", merge_fields), with_undeclared),
        build_team_struct,
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that uses it."""
    return F.explode(F.array(expr))
