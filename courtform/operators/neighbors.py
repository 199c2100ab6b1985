"""Exact k-nearest-neighbor search in low dimensions, using equi-joins on a grid index.

Each dimension is binned at the candidates' quantiles, so a cell holds a few dozen candidates
regardless of table size. A sample of nearby candidates gives each query a radius guaranteed to
contain ``k`` neighbors. The query is then joined only to the cells within that radius.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.operators.keyed import join_lookup, top_n_per_key
from courtform.session import snapshot

CELL_ROWS = 32

# Candidates sampled per region to bound the search radius. A larger sample only tightens the bound.
RADIUS_SAMPLE_SIZE = 4 * CELL_ROWS

# The radius bound is often very loose, so the first pass searches only this fraction of it.
INITIAL_RADIUS_FACTOR = 0.55

QUERIES_PER_TASK = 200_000


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    dimensions: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query, or all of them if there are fewer.

    The result has the query's ``key``, the Euclidean ``distance``, the 1-based rank ``place`` with
    ties broken by ascending key, and the candidate's row as the struct ``neighbor``.
    """
    # Among candidates with identical coordinates, only the first k can be nearest neighbors.
    candidates = snapshot(top_n_per_key(candidates, dimensions, [key], k).drop("place"))
    grid = _QuantileGrid(candidates, dimensions)
    indexed_candidates = candidates.selectExpr(
        f"{grid.cell()} AS cell", "struct(*) AS neighbor"
    )
    indexed_queries = queries.selectExpr(key, *dimensions, f"{grid.cell()} AS cell")
    # Size tasks by row count: a query is only a few bytes but joins to hundreds of candidates.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, queries.count() // QUERIES_PER_TASK)
    deltas = [f"({name} - neighbor.{name})" for name in dimensions]
    distance = f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

    samples = _sample_radius_candidates(
        indexed_queries.select("cell").distinct(), indexed_candidates, grid, key, k
    )
    radius = f"array_max(slice(sort_array(transform(scouts, neighbor -> {distance})), 1, {k}))"
    radius_queries = join_lookup(
        indexed_queries.repartition(n_partitions, key), samples, ["cell"]
    )
    radius_queries = snapshot(
        radius_queries.selectExpr(key, *dimensions, f"{radius} AS radius")
    )

    def search_within_radius(radius_queries: DataFrame) -> DataFrame:
        matches = (
            grid.cells_in_reach(radius_queries.dropna().repartition(n_partitions, key))
            .join(indexed_candidates, "cell")
            .filter(f"{distance} <= radius")
            .selectExpr(key, f"{distance} AS distance", "neighbor")
        )
        return top_n_per_key(matches, [key], ["distance", f"neighbor.{key}"], k)

    first_pass = snapshot(
        search_within_radius(
            radius_queries.withColumn("radius", F.col("radius") * INITIAL_RADIUS_FACTOR)
        )
    )
    resolved_keys = first_pass.filter(F.col("place") == k).select(key)
    second_pass = search_within_radius(
        radius_queries.join(resolved_keys, key, "left_anti")
    )
    return first_pass.join(resolved_keys, key, "left_semi").unionByName(second_pass)


class _QuantileGrid:
    """A grid index of quantile bins. A cell ID encodes each dimension's bin index as one digit."""

    def __init__(self, candidates: DataFrame, dimensions: Sequence[str]):
        self.base = max(
            2, round((candidates.count() / CELL_ROWS) ** (1 / len(dimensions)))
        )
        self.top_level = math.ceil(math.log2(self.base))
        probabilities = [bin_index / self.base for bin_index in range(1, self.base)]
        quantiles = candidates.approxQuantile(
            list(dimensions), probabilities, 0.05 / self.base
        )
        self.cuts = {
            name: [f"{edge!r}D" for edge in sorted(set(edges or [0.0]))]
            for name, edges in zip(dimensions, quantiles)
        }

    def slab(self, dimension: str, value_expr: str) -> str:
        edges = self.cuts[dimension]
        branches = (
            f"WHEN {value_expr} < {edge} THEN {bin_index}L"
            for bin_index, edge in enumerate(edges)
        )
        return f"CASE {' '.join(branches)} ELSE {len(edges)}L END"

    def cell(self) -> str:
        return self._number([self.slab(name, name) for name in self.cuts])

    def regions(self) -> str:
        """Return a SQL generator of a ``cell``'s enclosing regions, by level up to the full grid."""
        bin_exprs = [
            f"cell DIV {self.base**axis} % {self.base}"
            for axis in range(len(self.cuts))
        ]
        regions = (
            self._number([f"shiftright({bin_expr}, {level})" for bin_expr in bin_exprs])
            for level in range(self.top_level + 1)
        )
        return f"posexplode(array({', '.join(regions)})) AS (level, region)"

    def cells_in_reach(self, radius_queries: DataFrame) -> DataFrame:
        """Return one row per query and ``cell`` within its radius, with a rounding tolerance."""
        query_cols = radius_queries.columns
        padded_radius = "(radius * (1 + 1e-9))"
        df = radius_queries.selectExpr("*", "0L AS cell", "0D AS gap")
        for axis, (name, edges) in enumerate(self.cuts.items()):
            first_bin = self.slab(name, f"{name} - {padded_radius}")
            last_bin = self.slab(name, f"{name} + {padded_radius}")
            edge_array = f"array({', '.join(edges)})"
            lower = f"get({edge_array}, int(slab) - 1)"
            upper = f"get({edge_array}, int(slab))"
            min_distance = (
                f"hypot(gap, greatest({lower} - {name}, {name} - {upper}, 0))"
            )
            df = (
                df.selectExpr(
                    "*", f"explode(sequence({first_bin}, {last_bin})) AS slab"
                )
                .selectExpr(
                    *query_cols,
                    f"cell + slab * {self.base**axis} AS cell",
                    f"{min_distance} AS gap",
                )
                .filter(f"gap <= {padded_radius}")
            )
        return df.drop("gap")

    def _number(self, bin_exprs: Sequence[str]) -> str:
        return " + ".join(
            f"{bin_expr} * {self.base**axis}" for axis, bin_expr in enumerate(bin_exprs)
        )


def _sample_radius_candidates(
    cells: DataFrame,
    indexed_candidates: DataFrame,
    grid: _QuantileGrid,
    key: str,
    k: int,
) -> DataFrame:
    """Sample candidates for each cell from its smallest enclosing region that has at least ``k``.

    The sample only sets the search radius; the search itself considers every candidate within it.
    """
    region_key = ["level", "region"]
    region_candidates = indexed_candidates.selectExpr("neighbor", grid.regions())
    samples = (
        top_n_per_key(
            region_candidates,
            region_key,
            [F.xxhash64(f"neighbor.{key}")],
            max(k, RADIUS_SAMPLE_SIZE),
        )
        .groupBy(*region_key)
        .agg(F.collect_list("neighbor").alias("scouts"))
        .filter(f"size(scouts) >= {k} OR level = {grid.top_level}")
    )
    cell_samples = join_lookup(
        cells.selectExpr("cell", grid.regions()), samples, region_key, "inner"
    )
    return cell_samples.groupBy("cell").agg(F.min_by("scouts", "level").alias("scouts"))
