"""Top-k inner product search over sparse, non-negative integer vectors (Teflioudi et al., 2015).

Documents are bucketed by norm and processed in descending norm order. A query's threshold is its
k-th best score so far. Candidates are checked against it in three stages of increasing cost:

1. Norm pruning: a score cannot exceed the product of the two norms, so a query skips a bucket whose
   maximum norm is too small, along with all later buckets.
2. Coordinate pruning: partial scores use only the query's highest-impact coordinates. The remainder
   is bounded both by the product of the residual norms and by the score from the bucket's maximum
   values in the remaining coordinates.
3. Exact scoring: the remaining candidates are scored in 64-bit integers.

Floating-point bounds are widened to cover rounding error, so no result or tie is lost.
"""

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from courtform.llm.texts import lengths_to_offsets, positions_in_runs, run_bounds

TOLERANCE_FACTOR = 1 + 1e-6

# Low-impact coordinates are only bounded, as long as they total under this fraction of a threshold.
UNFOCUSED_SHARE = 0.25

# Approximate number of products computed per batch, regardless of query size.
MAX_PRODUCTS = 1 << 19

RANKING_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


class SparseRows:
    """Sparse vectors in CSR format: ``offsets`` delimit each row's ``coordinates`` and ``values``."""

    def __init__(
        self, offsets: np.ndarray, coordinates: np.ndarray, values: np.ndarray
    ):
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self.coordinates = coordinates.astype(np.int64)
        self.values = values.astype(np.int64)

    @classmethod
    def of(cls, coordinates: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        """Build sparse rows from two array columns of equal shape."""
        offsets = lengths_to_offsets(coordinates.value_lengths().to_numpy())
        return cls(
            offsets, coordinates.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return self.totals(self.values.astype(float) ** 2)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per stored value."""
        return np.bincount(self.owners, weights, len(self))


class TopKAccumulator:
    """Maintains the running top ``k`` documents for each query in the ``best`` table.

    Ties are broken by ascending id, nulls last. ``pairs`` counts query-document pairs by the stage
    that pruned or scored them: ``length`` (norm), ``coordinates`` or ``exact``. Scores below a
    query's ``min_score`` are ignored.
    """

    def __init__(
        self,
        queries: SparseRows,
        k: int,
        id_type: pa.DataType,
        min_score: np.ndarray | float = 1,
    ):
        self.queries = queries
        self.k = k
        self.pairs = Counter()
        self.thresholds = np.full(len(queries), min_score, float)
        columns = {"query": pa.int64(), "doc_id": id_type, "score": pa.int64()}
        self.best = pa.schema(columns).empty_table()

    def offer(self, doc_ids: pa.Array, docs: SparseRows) -> None:
        """Update the top-k results with one bucket of documents."""
        norm_bounds = (
            np.sqrt(self.queries.squares * docs.squares.max()) * TOLERANCE_FACTOR
        )
        is_active = norm_bounds >= self.thresholds
        self.pairs["length"] += int((~is_active).sum()) * len(docs)
        if not is_active.any():
            return
        postings = _Postings(docs, self.queries.coordinates.max() + 1)
        query, doc = np.nonzero(self._survivors(is_active, docs, postings))
        self.pairs.update(
            exact=len(doc), coordinates=int(is_active.sum()) * len(docs) - len(doc)
        )
        scores = self._exact(query, doc, postings)
        meets_threshold = scores * TOLERANCE_FACTOR >= self.thresholds[query]
        self._keep(
            pa.table(
                [
                    query[meets_threshold],
                    doc_ids.take(doc[meets_threshold]),
                    scores[meets_threshold],
                ],
                self.best.schema,
            )
        )

    def _survivors(
        self, is_active: np.ndarray, docs: SparseRows, postings: "_Postings"
    ) -> np.ndarray:
        """Return a query-by-document mask of the candidates that pass coordinate pruning."""
        queries = self.queries
        weights = self.queries.values.astype(float)
        max_contributions = weights * postings.largest[queries.coordinates]
        is_low_impact = self._lightest(max_contributions)
        focus_indices = np.flatnonzero(is_active[queries.owners] & ~is_low_impact)

        partial_scores, partial_sq_norms = np.zeros((2, len(queries) * len(docs)))
        terms = queries.coordinates[focus_indices]
        for term_indices, positions in _expand_ranges(
            postings.offsets[terms], postings.sizes[terms]
        ):
            flat_indices = (
                queries.owners[focus_indices[term_indices]] * len(docs)
                + postings.docs[positions]
            )
            values = postings.values[positions].astype(float)
            np.add.at(
                partial_scores,
                flat_indices,
                weights[focus_indices[term_indices]] * values,
            )
            np.add.at(partial_sq_norms, flat_indices, values**2)
        partial_scores = partial_scores.reshape(-1, len(docs))
        partial_sq_norms = partial_sq_norms.reshape(-1, len(docs))

        residual_sq_norms = docs.squares * TOLERANCE_FACTOR - partial_sq_norms
        norm_bounds = np.sqrt(
            queries.totals(is_low_impact * weights**2)[:, None] * residual_sq_norms
        )
        upper_bounds = partial_scores + np.minimum(
            norm_bounds, queries.totals(is_low_impact * max_contributions)[:, None]
        )
        thresholds = self.thresholds
        if len(docs) >= self.k:
            # Partial scores are lower bounds, so the bucket's k-th best can raise the threshold.
            thresholds = np.maximum(
                thresholds, np.partition(partial_scores, -self.k)[:, -self.k]
            )
        return is_active[:, None] & (
            upper_bounds * TOLERANCE_FACTOR >= thresholds[:, None]
        )

    def _lightest(self, max_contributions: np.ndarray) -> np.ndarray:
        """Flag each query's lowest-impact coordinates, up to ``UNFOCUSED_SHARE`` of its threshold."""
        queries = self.queries
        is_low_impact = np.empty(len(max_contributions), bool)
        sort_order = np.lexsort([max_contributions, queries.owners])
        prefix_sums = np.concatenate([[0], np.cumsum(max_contributions[sort_order])])
        query_prefix_sums = (
            prefix_sums[1:] - prefix_sums[queries.offsets[queries.owners]]
        )
        is_low_impact[sort_order] = (
            query_prefix_sums < UNFOCUSED_SHARE * self.thresholds[queries.owners]
        )
        return is_low_impact

    def _exact(
        self, query: np.ndarray, doc: np.ndarray, postings: "_Postings"
    ) -> np.ndarray:
        queries = self.queries
        scores = np.zeros(len(query), np.int64)
        for pair_indices, positions in _expand_ranges(
            queries.offsets[query], queries.sizes[query]
        ):
            impacts = postings.value_at(
                queries.coordinates[positions], doc[pair_indices]
            )
            np.add.at(scores, pair_indices, queries.values[positions] * impacts)
        return scores

    def _keep(self, candidates: pa.Table) -> None:
        ranked = pa.concat_tables([self.best, candidates]).sort_by(RANKING_SORT_KEYS)
        query = ranked["query"].to_numpy()
        score = ranked["score"].to_numpy()
        ranks = positions_in_runs(np.diff(run_bounds(query)))
        self.best = ranked.filter(ranks < self.k)
        self.thresholds[query[ranks == self.k - 1]] = score[ranks == self.k - 1]


class _Postings:
    """Inverted index of a bucket: the ``docs``, ``values`` and ``largest`` value per coordinate."""

    def __init__(self, bucket: SparseRows, width: int):
        self._n_docs = len(bucket)
        flat_indices = bucket.coordinates * len(bucket) + bucket.owners
        sort_order = np.argsort(flat_indices)
        self._cells = flat_indices[sort_order]
        self.docs = bucket.owners[sort_order]
        self.values = bucket.values[sort_order]
        self.sizes = np.bincount(bucket.coordinates, minlength=width)
        self.offsets, self.largest = lengths_to_offsets(self.sizes), np.zeros(
            len(self.sizes), np.int64
        )
        np.maximum.at(self.largest, bucket.coordinates, bucket.values)

    def value_at(self, coordinates: np.ndarray, docs: np.ndarray) -> np.ndarray:
        flat_indices = coordinates * self._n_docs + docs
        positions = np.minimum(
            np.searchsorted(self._cells, flat_indices), len(self._cells) - 1
        )
        return np.where(
            self._cells[positions] == flat_indices, self.values[positions], 0
        )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the range index and position of every element in the ranges, in bounded batches."""
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // MAX_PRODUCTS)
    for first, stop in zip(bounds, bounds[1:]):
        range_indices = np.repeat(np.arange(first, stop), sizes[first:stop])
        yield range_indices, starts[range_indices] + positions_in_runs(
            sizes[first:stop]
        )
