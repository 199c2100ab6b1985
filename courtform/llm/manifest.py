"""A Merkle manifest of a table: one root hash for all rows and an inclusion proof for each row.

Every row is a leaf. A group's leaves are sorted by id and hashed in batches of siblings, level by
level, up to the group's subroot; the subroots are hashed the same way to produce the root. A final
batch is hashed even if it has only one node, and hashing stops at a level with a single node.

A fixed number of consecutive nodes form a superblock, a subtree that fits in one task regardless of
group size. The only external data its leaves need is the proof of the superblock's root. Those
proofs are built by applying the same steps recursively to the superblock roots. A single cogroup
then pairs each superblock's leaves with its outer nodes to hash the subtree, append the outer proof
to each inner proof and recompute the root.

A proof is an array of steps from leaf to root. Each step concatenates a batch's digests in order,
with ``*`` as a placeholder for the node on the path. Digests are lower-case hex SHA-256 and are
hashed as text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.operators.keyed import join_lookup, union_by_name
from courtform.operators.series import Series, position
from courtform.session import snapshot
from courtform.sources.files import read_json, write_json

OWN_PLACE = "*"
LEAF_COLUMNS = ["tree", "doc_id", "digest"]
SUPERBLOCK_KEYS = ["tree", "block"]

# Node names are strings because pandas converts integer columns containing nulls to floats.
NODE_SCHEMA = "tree string, index long, name string, digest string"
PROOF_SCHEMA = f"{NODE_SCHEMA}, subroot string, root string, proof array<string>, folded_root string"


@dataclass(frozen=True)
class MerkleScheme:
    """Tree layout: leaves hash ``columns``, with one subtree per ``group``, ordered by ``doc_id``.

    Each node has up to ``fan_out`` children. A superblock spans ``block_levels`` levels, which
    bounds task memory without affecting any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 2
    block_levels: int = 12

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1 or "doc_id" not in self.columns:
            raise ValueError(f"invalid settings: {self}")

    def leaf(self) -> Column:
        """Return the row digest, encoding values as ``<byte length>:<text>`` and nulls as ``-``."""
        values = (F.col(name).cast("string") for name in self.columns)
        encoded = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in encoded)), 256
        )

    def build(self, docs: DataFrame) -> "Manifest":
        """Build a manifest of all rows, independent of their order and partitioning.

        The null group sorts first and the others follow in byte order. Null ids sort first within
        their group. Rows with the same id are ordered by digest, and each duplicate is its own leaf.
        """
        return self.over(self.leaves(docs))

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Project each row to the ``tree``, ``doc_id`` and ``digest`` needed to build a manifest."""
        tree = F.concat(F.lit("x"), F.hex(F.col(self.group).cast("string")))
        return docs.select(
            F.coalesce(tree, F.lit("")).alias("tree"),
            F.col("doc_id").alias("doc_id"),
            self.leaf().alias("digest"),
        )

    def over(self, leaves: DataFrame) -> "Manifest":
        """Build a manifest from precomputed :meth:`leaves`."""
        rows = leaves.select(
            *LEAF_COLUMNS, F.monotonically_increasing_id().alias("copy")
        )
        ordered = Series.in_blocks(rows, ["tree"], ["doc_id", "digest", "copy"])
        indexed = snapshot(ordered.looking_back(index=position()).rows().drop("copy"))
        return Manifest(self, indexed, self._outer_nodes(indexed, are_subroots=False))

    def exchange(self, nodes: DataFrame, outer_nodes: DataFrame) -> DataFrame:
        """Return each node with its full proof and the root computed from its ``received`` digest."""

        def build_proofs(
            key: tuple, nodes_pdf: pd.DataFrame, outer_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            nodes_pdf, (block_root,) = (
                nodes_pdf.sort_values("index"),
                outer_pdf.itertuples(),
            )
            levels = self._reduce(nodes_pdf["digest"].tolist(), is_first=key[1] == 0)
            proofs = self._proofs(levels, list(block_root.proof))
            roots = (
                list(map(fold, nodes_pdf["received"], proofs))
                if "received" in nodes_pdf
                else None
            )
            return nodes_pdf[["tree", "index", "name", "digest"]].assign(
                subroot=block_root.subroot,
                root=block_root.root,
                proof=pd.Series(proofs, nodes_pdf.index, object),
                folded_root=roots,
            )

        cogrouped = self._in_superblocks(nodes).cogroup(
            outer_nodes.groupBy(*SUPERBLOCK_KEYS)
        )
        return cogrouped.applyInPandas(build_proofs, PROOF_SCHEMA)

    def _outer_nodes(self, nodes: DataFrame, are_subroots: bool) -> DataFrame:
        """Return the ``proof``, ``subroot`` and ``root`` for each superblock root of ``nodes``."""
        block_roots = snapshot(self._tops(nodes))
        if not block_roots.where("index > 0").isEmpty():
            proofs = self.exchange(
                block_roots, self._outer_nodes(block_roots, are_subroots)
            )
            return snapshot(
                proofs.selectExpr("tree", "index AS block", "subroot", "root", "proof")
            )
        if are_subroots:
            proofs = block_roots.selectExpr(
                "*", "digest AS root", "array()::ARRAY<STRING> AS proof"
            )
        else:
            subroots = (
                Series.of(block_roots, [], ["name"])
                .looking_back(index=position())
                .rows()
            )
            subroots = snapshot(subroots.withColumn("tree", F.lit("")))
            proofs = self.exchange(
                subroots, self._outer_nodes(subroots, are_subroots=True)
            )
        proof_columns = "digest AS subroot", "root", "proof"
        return snapshot(
            proofs.selectExpr("name AS tree", "0L AS block", *proof_columns)
        )

    def _tops(self, nodes: DataFrame) -> DataFrame:
        """Return each superblock's root as a node of the next tier, named after its tree."""

        def compute_block_root(key: tuple, nodes_pdf: pd.DataFrame) -> pd.DataFrame:
            (tree, block), digests = (
                key,
                nodes_pdf.sort_values("index")["digest"].tolist(),
            )
            (block_root,) = self._reduce(digests, is_first=block == 0)[-1]
            return pd.DataFrame(
                [{"tree": tree, "index": block, "name": tree, "digest": block_root}]
            )

        superblocks = self._in_superblocks(nodes.select("tree", "index", "digest"))
        return superblocks.applyInPandas(compute_block_root, NODE_SCHEMA)

    def _in_superblocks(self, nodes: DataFrame):
        block = F.expr(f"index DIV {self.fan_out**self.block_levels}")
        return nodes.withColumn("block", block).groupBy(*SUPERBLOCK_KEYS)

    def _reduce(self, digests: list[str], is_first: bool) -> list[list[str]]:
        """Compute a superblock's levels from the bottom up.

        Only the first superblock can be an entire tree. Later ones have neighbours on every level,
        so they are hashed to full height even when only one node remains.
        """
        levels = [digests]
        while len(levels[-1]) > 1 or (
            not is_first and len(levels) <= self.block_levels
        ):
            levels.append(
                [_digest("".join(batch)) for batch in batched(levels[-1], self.fan_out)]
            )
        return levels

    def _proofs(
        self, levels: list[list[str]], outer_proof: list[str]
    ) -> list[list[str]]:
        """Build each bottom-level node's proof by prepending its step to its parent's proof."""
        proofs = [outer_proof]
        for level in reversed(levels[:-1]):
            proofs = [
                ["".join([*batch[:i], OWN_PLACE, *batch[i + 1 :]]), *parent_proof]
                for batch, parent_proof in zip(
                    batched(level, self.fan_out), proofs, strict=True
                )
                for i in range(len(batch))
            ]
        return proofs


@dataclass(frozen=True)
class Manifest:
    """Holds the indexed ``leaves`` and each superblock's ``outer`` nodes, but no document text."""

    scheme: MerkleScheme
    leaves: DataFrame
    outer: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by :meth:`save`."""
        scheme = MerkleScheme(**read_json(spark, f"{path}/manifest.json")["scheme"])
        tables = (
            spark.read.parquet(f"{path}/{name}.parquet") for name in ("leaves", "outer")
        )
        return cls(scheme, *tables)

    def save(self, path: str) -> None:
        """Save the manifest to a new directory. The metadata file with the root is written last."""
        self.leaves.write.parquet(f"{path}/leaves.parquet")
        self.outer.write.parquet(f"{path}/outer.parquet")
        metadata = {"scheme": asdict(self.scheme), "root": self.root()}
        write_json(self.leaves.sparkSession, f"{path}/manifest.json", metadata)

    def root(self) -> str | None:
        """Return the table's Merkle root, or ``None`` if the table is empty."""
        row = self.outer.select("root").first()
        return row and row["root"]

    def authenticated(self, trusted_root: str | None) -> "Manifest":
        """Rebuild the manifest from its leaves, raising if its root differs from ``trusted_root``.

        Anyone who can tamper with a table can also tamper with a manifest stored alongside it. With
        this check, only the root needs to be obtained out of band. Leaf ids are not authenticated.
        """
        rebuilt = self.scheme.over(self.leaves)
        if (actual_root := rebuilt.root()) != trusted_root:
            raise ValueError(
                f"the leaves give the root {actual_root}, not {trusted_root}"
            )
        return rebuilt

    def updated(
        self, upserts: DataFrame, deletions: DataFrame | None = None
    ) -> "Manifest":
        """Return the manifest after upserts and deletions, without reading or hashing other rows.

        ``upserts`` replace all rows with the same ``doc_id``. Rows whose id is in ``deletions`` are
        removed unless that id is also upserted. Id matching is null-safe.
        """
        added = snapshot(self.scheme.leaves(upserts))
        ids = union_by_name(
            df.select("doc_id") for df in (added, deletions) if df is not None
        )
        unchanged = join_lookup(
            self.leaves.select(*LEAF_COLUMNS), ids.distinct(), ["doc_id"], "left_anti"
        )
        return self.scheme.over(unchanged.union(added))

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, returning one row per leaf.

        The result has ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and
        ``verified``. ``folded_root`` is the root computed from the received row with that id, or
        null if there is none; ``verified`` is true if it equals ``root``. If several rows share the
        id, the one matching the leaf is used, falling back to the one with the lowest digest.
        """
        digests = snapshot(
            received.select("doc_id", self.scheme.leaf().alias("digest")).distinct()
        )
        by_hash = digests.select("digest", F.col("digest").alias("intact"))
        by_id = digests.groupBy("doc_id").agg(F.min("digest").alias("other"))
        nodes = join_lookup(
            join_lookup(self.leaves, by_hash, ["digest"]), by_id, ["doc_id"]
        ).selectExpr(
            "tree",
            "index",
            "string(doc_id) AS name",
            "digest",
            "nvl(intact, other) AS received",
        )
        return self.scheme.exchange(nodes, self.outer).select(
            F.col("name").cast(self.leaves.schema["doc_id"].dataType).alias("doc_id"),
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            "folded_root",
            F.expr("folded_root <=> root").alias("verified"),
        )

    def unlisted(self, received: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for received rows not in the manifest (added or modified)."""
        actual = received.select("doc_id", self.scheme.leaf().alias("digest"))
        expected = self.leaves.select("digest").distinct()
        return join_lookup(actual, expected, ["digest"], "left_anti").withColumnRenamed(
            "digest", "leaf"
        )

    def miscounted(self, received: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``n_listed`` and ``n_received`` where the counts differ.

        Inclusion proofs cannot detect missing or extra duplicates of a row. This result is empty
        only if ``received`` contains exactly the manifest's rows.
        """
        sides = {"n_listed": self.leaves, "n_received": self.scheme.leaves(received)}
        combined = union_by_name(
            df.withColumn("side", F.lit(side)) for side, df in sides.items()
        )
        count_exprs = (F.count_if(F.col("side") == side).alias(side) for side in sides)
        counts = combined.groupBy("doc_id", F.col("digest").alias("leaf")).agg(
            *count_exprs
        )
        return counts.where("n_listed != n_received")


def fold(digest: str | None, proof: Iterable[str]) -> str | None:
    """Compute the root from a leaf digest and its proof, so a row can be verified independently."""
    if digest is None:
        return None
    for step in proof:
        digest = _digest(step.replace(OWN_PLACE, digest))
    return digest


def siblings(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests, level by level and left to right within each level."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN_PLACE))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
