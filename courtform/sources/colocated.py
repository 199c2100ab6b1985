"""A copy of the five family tables, bucketed by the team-game join key.

Tables with the same bucketing and sort order are joined bucket by bucket, so the five-way join
needs no shuffle. This pays off when the families are read together more often than they change.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.schema import FAMILIES, MEASURES, TEAM_GAME_KEY, box_table
from courtform.session import run_concurrently
from courtform.sources.commits import CommitLog
from courtform.sources.files import exists, get_partition_path, qualify_path
from courtform.sources.fingerprints import box_digests, changed_seasons
from courtform.sources.store import Store

# A bucketing column cannot also be a partition column, so partition by a copy of the season.
PARTITION_COLUMN = "kept_season"

# Each join task holds one bucket's rows for all seasons and all five families at once.
BUCKET_ROWS = 250_000


@dataclass(frozen=True)
class ColocatedBoxes:
    """Bucketed box score tables stored in ``out``.

    A commit log records the bucket count and each season's location, so no persistent catalog is
    needed: a session registers the tables on read. Data is only written to new directories, and
    changes become visible atomically across all families.
    """

    out: Store

    def sync(self, store: Store, n_buckets: int | None = None) -> list[str]:
        """Rewrite the seasons whose box scores differ from ``store`` and return those seasons.

        The first call sets ``n_buckets``, by default from the size of the largest family. Passing
        a different value later rewrites all seasons.
        """
        version = self._log.last()
        digests = box_digests(store)
        previous = (
            self._log.read(version) if version else {"digests": {}, "folders": {}}
        )
        n_buckets = (
            n_buckets or previous.get("n_buckets") or _compute_num_buckets(store)
        )
        same_bucketing = n_buckets == previous.get("n_buckets")
        stale_seasons = changed_seasons(
            previous["digests"] if same_bucketing else {}, digests
        )
        if same_bucketing and not stale_seasons:
            return []

        name = uuid.uuid4().hex[:12]

        def write_family(family: str) -> None:
            df = (
                store.only(stale_seasons)
                .box(family)
                .withColumn(PARTITION_COLUMN, F.col("season"))
            )
            writer = df.repartition(n_buckets, *TEAM_GAME_KEY).write.partitionBy(
                PARTITION_COLUMN
            )
            writer = (
                writer.bucketBy(n_buckets, *TEAM_GAME_KEY)
                .sortBy(*TEAM_GAME_KEY)
                .format("parquet")
            )
            # Bucketed writes require the catalog. Dropping the external table keeps its files.
            writer.saveAsTable(
                f"written_{family}_{name}", path=self._path(name, family)
            )
            store.spark.sql(f"DROP TABLE written_{family}_{name}")

        run_concurrently(store.spark, write_family, FAMILIES)
        folders = {
            season: name if season in stale_seasons else previous["folders"][season]
            for season in digests
        }
        manifest = {
            "name": name,
            "n_buckets": n_buckets,
            "digests": digests,
            "folders": folders,
        }
        self._log.append(version, manifest)
        return stale_seasons

    def boxes(self, seasons: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the families in the same format as :meth:`courtform.sources.store.Store.boxes`."""
        if not (version := self._log.last()):
            raise FileNotFoundError(f"{self.out.folder} holds no box scores yet")
        manifest = self._log.read(version)
        predicate = (
            F.lit(True)
            if seasons is None
            else F.col(PARTITION_COLUMN).isin(list(seasons))
        )
        tables = {family: self._declared(family, manifest) for family in FAMILIES}
        return {
            family: df.filter(predicate).drop(PARTITION_COLUMN)
            for family, df in tables.items()
        }

    def _declared(self, family: str, manifest: dict) -> DataFrame:
        """Register and read one version of a family, using the manifest's partition locations."""
        spark = self.out.spark
        table = f"{box_table(family)}_{manifest['name']}"
        key = ", ".join(TEAM_GAME_KEY)
        measures = (f"{name} DOUBLE" for name in MEASURES[family])
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} (row_id BIGINT, season STRING, gameId BIGINT,
                teamTricode STRING, {", ".join(measures)}, {PARTITION_COLUMN} STRING)
            USING parquet PARTITIONED BY ({PARTITION_COLUMN})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {manifest["n_buckets"]} BUCKETS
            LOCATION {_quote_sql_string(self._path(manifest["name"], family))}"""
        )
        for season, name in manifest["folders"].items():
            folder = get_partition_path(
                spark, self._path(name, family), [PARTITION_COLUMN], [season]
            )
            if exists(spark, folder):
                partition = f"({PARTITION_COLUMN} = {_quote_sql_string(season)}) LOCATION {_quote_sql_string(folder)}"
                spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION {partition}"
                )
        return spark.table(table)

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.out.spark, self.out.inside("versions").folder)

    def _path(self, name: str, family: str) -> str:
        return qualify_path(
            self.out.spark, self.out.inside(f"data/{name}").path(box_table(family))
        )


def _compute_num_buckets(store: Store) -> int:
    max_rows = max(df.count() for df in store.boxes().values())
    return max(
        store.spark.sparkContext.defaultParallelism, math.ceil(max_rows / BUCKET_ROWS)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
