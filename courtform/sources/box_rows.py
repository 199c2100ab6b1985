"""Convert decoded responses to family table rows and track the lineage of stored rows."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import (
    make_unique_column_names,
    name_list,
    pack_double_array,
    unpack_array_exprs,
)
from courtform.operators.box_scores import union_families
from courtform.operators.keyed import union_by_name
from courtform.operators.responses import EXTRA_COLUMNS_BY_TYPE, explode_team_entries
from courtform.operators.series import Series, position
from courtform.schema import (
    FAMILIES,
    FAMILY_GAME_KEY,
    GAME_KEY,
    MEASURES,
    SCHEMAS,
    box_table,
)
from courtform.session import checkpoint
from courtform.sources.files import read_marker, write_json
from courtform.sources.parquet import create_local_dataframe
from courtform.sources.store import ExtraColumn, Store

LINEAGE_COLUMNS = ["payload_id", "run_no"]
EXTRA_FIELD_TYPE = "struct<name: string, number: double, text: string>"


class Numbering(NamedTuple):
    """The next available ``row_id`` and ``run_no`` for a store."""

    row_id: int
    run_no: int

    @classmethod
    def after(cls, store: Store) -> "Numbering":
        """Read the counters saved by the last load, scanning the tables only if there are none."""
        if saved_counters := read_marker(store.spark, store.path("numbering", "json")):
            return cls(**saved_counters)
        df = read_rows_with_lineage(Store(store.spark, store.folder).or_empty())
        max_values = df.agg(F.max("row_id"), F.max("run_no")).first()
        return cls(*((value or 0) + 1 for value in max_values)).note(store)

    def note(self, store: Store) -> "Numbering":
        """Persist the counters in the store."""
        write_json(store.spark, store.path("numbering", "json"), self._asdict())
        return self


def assign_row_ids(
    responses_df: DataFrame, store: Store, sized_by: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Explode decoded responses into team rows with IDs, and return them with their ``run_no``.

    IDs follow arrival order, then position within the response. They are reserved before any row
    is written, so an interrupted job cannot cause reuse. The result is checkpointed. Both teams of
    a response stay in one partition, and therefore one file, so a game is never partially written.
    For ``sized_by``, see :meth:`Series.of`.
    """
    counters = Numbering.after(store)
    series = Series.of(responses_df, ["family"], ["payload_id"], sized_by)
    df = explode_team_entries(
        series.looking_back(rows_before=position(F.size("teams"))).rows()
    )
    row_id = counters.row_id + F.col("rows_before") + F.col("entry")
    df = checkpoint(
        df.withColumns({"row_id": row_id, "run_no": F.lit(counters.run_no)})
    )
    if n_rows := df.count():
        Numbering(counters.row_id + n_rows, counters.run_no + 1).note(store)
    return df, counters.run_no


def add_extra_columns(df: DataFrame, store: Store, max_fields: int) -> None:
    """Register a column in each family's table for every new (field, type) pair in ``df``."""
    fields_df = union_by_name(
        df.selectExpr(
            "family", f"explode(map_keys({map_col})) AS field", f"'{dtype}' AS type"
        )
        for dtype, map_col in EXTRA_COLUMNS_BY_TYPE.items()
    )
    rows = fields_df.distinct().take(len(FAMILIES) * max_fields + 1)
    fields_by_table = {
        box_table(family): [row[1:] for row in rows if row[0] == family]
        for family in FAMILIES
    }
    register_fields(store, fields_by_table, max_fields)


def register_fields(
    store: Store,
    fields_by_table: Mapping[str, Iterable[tuple[str, str]]],
    max_fields: int,
) -> None:
    """Register an extra column for each (field, type) pair that a table does not have yet.

    Column names are derived from field names, sanitized and made unique. If any table would exceed
    ``max_fields`` extra columns, raise ``ValueError`` without registering anything.
    """
    new_columns = []
    for table, fields in fields_by_table.items():
        existing = {
            (extra.field, extra.type): extra.column
            for extra in store.extra_columns(table)
        }
        new_fields = sorted(set(fields) - set(existing))
        if len(existing) + len(new_fields) > max_fields:
            raise ValueError(f"{table} would have more than {max_fields} extra columns")
        reserved_names = [*SCHEMAS[table].names, "shard", "action", *existing.values()]
        names = make_unique_column_names(
            (field for field, _ in new_fields), reserved_names
        )
        new_columns += [
            ExtraColumn(table, *field, name) for field, name in zip(new_fields, names)
        ]
    if new_columns:
        columns_df = create_local_dataframe(
            store.spark, dict(zip(ExtraColumn._fields, zip(*new_columns)))
        )
        columns_df.write.mode("append").parquet(store.path("extra_columns"))


def extract_extra_columns(extras: Iterable[ExtraColumn]) -> list[Column]:
    """Build expressions that extract the extra columns from team rows decoded with all fields."""
    return [
        F.col(EXTRA_COLUMNS_BY_TYPE[extra.type])[extra.field].alias(extra.column)
        for extra in extras
    ]


def to_table_schema(
    df: DataFrame, family: str, extras: Iterable[ExtraColumn] = ()
) -> DataFrame:
    """Filter team rows with assigned IDs to one family and project them to its table schema."""
    measures = map(F.expr, unpack_array_exprs("measures", MEASURES[family]))
    return df.filter(F.col("family") == family).select(
        "row_id",
        "season",
        "gameId",
        "teamTricode",
        *measures,
        *LINEAGE_COLUMNS,
        *extract_extra_columns(extras),
    )


def read_rows_with_lineage(
    store: Store, families: Iterable[str] = FAMILIES
) -> DataFrame:
    """Read and union the family tables, with a ``measures`` array and the lineage columns."""
    return union_families(
        {family: store.read(box_table(family)) for family in families}, *LINEAGE_COLUMNS
    )


def summarize_stored_games(df: DataFrame) -> DataFrame:
    """Return the minimum row ID and payload ID per family and game.

    ``df`` holds rows from :func:`read_rows_with_lineage`.
    """
    min_ids = F.min("row_id").alias("held_row"), F.min("payload_id").alias(
        "held_payload"
    )
    return df.groupBy(*FAMILY_GAME_KEY).agg(*min_ids)


def summarize_loaded_games(store: Store) -> DataFrame:
    """Return row counts, value counts and lineage per family and game loaded from a response."""
    return (
        read_rows_with_lineage(store)
        .filter(F.isnotnull("payload_id"))
        .groupBy("family", "season", "gameId")
        .agg(
            F.min("payload_id").alias("payload_id"),
            F.count("*").alias("n_rows"),
            F.sum(F.size(F.array_compact("measures"))).alias("n_values"),
            F.min("run_no").alias("run_no"),
        )
    )


def compute_game_totals(store: Store) -> DataFrame:
    """Compute row counts, value counts and sums per game and family, for reconciling two stores."""
    df = union_families(store.boxes()).withColumn(
        "present", F.array_compact("measures")
    )
    totals_df = df.groupBy(*FAMILY_GAME_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.size("present")).alias("n_values"),
        F.sum(F.aggregate("present", F.lit(0.0), lambda acc, x: acc + x)).alias(
            "value_sum"
        ),
    )
    games_df = store.games()
    total_cols = totals_df.drop(*FAMILY_GAME_KEY).columns
    game_families_df = games_df.withColumn("family", F.explode(name_list(FAMILIES)))
    joined_df = game_families_df.join(totals_df, FAMILY_GAME_KEY, "left").fillna(
        0, total_cols
    )
    return joined_df.select(
        "season", "gameId", "family", *games_df.drop(*GAME_KEY).columns, *total_cols
    )


def read_rows_with_extras(store: Store) -> DataFrame:
    """Read all box scores with their ``origin`` and their undeclared fields as arrays."""
    return union_by_name(_read_family_with_extras(store, family) for family in FAMILIES)


def _read_family_with_extras(store: Store, family: str) -> DataFrame:
    def to_struct(extra: ExtraColumn) -> Column:
        value = F.col(extra.column)
        values = (
            (value, F.lit(None)) if extra.type == "double" else (F.lit(None), value)
        )
        return F.when(
            value.isNotNull(),
            F.struct(F.lit(extra.field), *values).cast(EXTRA_FIELD_TYPE),
        )

    table = box_table(family)
    entries = F.array(*map(to_struct, store.extra_columns(table))).cast(
        f"array<{EXTRA_FIELD_TYPE}>"
    )
    df = store.read_whole(table).select(
        F.lit(family).alias("family"),
        F.when(F.isnull("payload_id"), "stored").otherwise("fetched").alias("origin"),
        "season",
        "gameId",
        "teamTricode",
        pack_double_array(f"nanvl({name}, NULL)" for name in MEASURES[family]).alias(
            "measures"
        ),
        F.array_compact(entries).alias("extras"),
    )
    array_cols = {
        f"extra_{field}s": F.col("extras")[field]
        for field in ("name", "number", "text")
    }
    return df.withColumns(array_cols).drop("extras")
