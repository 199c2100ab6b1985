"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text. Feature hashing fixes the model size at
languages times buckets, regardless of corpus size. The log probability matrix is broadcast, and
each task multiplies it by a sparse count matrix of its texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text
from courtform.llm.texts import byte_slices
from courtform.session import snapshot

UNDETERMINED = "und"
MAX_BATCH_BYTES = 1 << 16
LANGUAGES_IN_MEMORY = 32

# Knuth's multiplicative hash: the product's high bits depend on all bits of a 32-bit input.
HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the lower-cased n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 18

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError(f"invalid settings: {self}")

    def sparse_counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the count matrix in batches of (row, bucket, count) arrays, ordered by row."""
        # The row and bucket are packed into one 32-bit key, which limits the rows per batch.
        max_rows = 1 << (32 - self.bits)
        for chunk in byte_slices(texts, MAX_BATCH_BYTES):
            for start in range(chunk.start, chunk.stop, max_rows):
                batch = pc.utf8_lower(
                    texts[start : min(start + max_rows, chunk.stop)]
                ).to_pylist()
                keys, counts = np.unique(self._cells(batch), return_counts=True)
                keys = keys.astype(np.int64)
                yield start + (keys >> self.bits), keys & (2**self.bits - 1), counts

    def _cells(self, texts: list[str]) -> np.ndarray:
        """Return each n-gram's packed (row, bucket) key. Space padding marks text boundaries."""
        padded = [f" {text} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        rows = (
            np.arange(len(texts), dtype=np.uint32).repeat(list(map(len, padded)))
            << self.bits
        )
        keys = []
        hashes = np.ones(len(code_points), np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            size = len(code_points) - offset
            hashes = (
                (hashes ^ (hashes >> 15))[:size] + code_points[offset:]
            ) * HASH_MULTIPLIER
            is_same_text = rows[:size] == rows[offset:]
            keys.append((rows[offset:] | hashes >> (32 - self.bits))[is_same_text])
        return np.concatenate(keys)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model: sorted ``languages``, their log priors and per-bucket log probabilities."""

    hasher: NgramHasher
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        smoothing: float = 0.1,
        max_model_bytes: int = 256 << 20,
    ) -> "LanguageClassifier":
        """Train on all rows with a ``lang`` and a text containing a letter, including duplicates.

        Raises ``ValueError`` before collecting the model if it would exceed ``max_model_bytes``.
        """
        labelled = docs.select(F.col("lang").cast("string"), clean_text()).toDF(
            "lang", "text"
        )
        labelled = labelled.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
        counts = labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, hasher),
            "lang string, bucket long, count long",
        )
        counts = snapshot(
            counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )

        n_buckets = 2**hasher.bits
        max_langs = max_model_bytes // (4 * n_buckets)
        doc_counts = dict(
            counts.filter(F.col("bucket") == n_buckets)
            .drop("bucket")
            .take(max_langs + 1)
        )
        if len(doc_counts) > max_langs:
            raise ValueError(
                f"over {max_langs} languages: use fewer buckets or a larger model bound"
            )
        languages = sorted(doc_counts)
        matrix = np.zeros((len(languages), n_buckets), np.float32)
        entries = counts.filter(F.col("bucket") < n_buckets).groupBy("lang")
        entries = entries.agg(
            F.collect_list(F.struct("bucket", "count")).alias("cells")
        )
        by_language = entries.select("lang", "cells.bucket", "cells.count")
        for language, buckets, bucket_counts in by_language.toLocalIterator():
            matrix[languages.index(language), buckets] = bucket_counts

        # Ignore n-grams unseen in training, since they provide no evidence for any language.
        seen = matrix.any(axis=0)
        for row in matrix:
            smoothed = row[seen].astype(np.float64) + smoothing
            row[seen] = np.log(smoothed / smoothed.sum())
        class_counts = np.array([doc_counts[language] for language in languages], float)
        return cls(
            hasher, languages, np.log(class_counts / max(1, class_counts.sum())), matrix
        )

    def predict(
        self, docs: DataFrame, keep_columns: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_columns``, the most likely ``lang_pred`` and its posterior ``score``.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties go to the language that sorts first.
        """
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_probabilities)
        hasher = self.hasher
        languages = self.languages
        log_priors = self.log_priors

        @F.arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            log_joint = np.tile(log_priors[:, None], len(texts))
            for rows, buckets, counts in hasher.sparse_counts(texts):
                starts = np.searchsorted(rows, np.arange(rows[0], rows[-1] + 1))
                for scores, weights in zip(log_joint, log_probs_bc.value):
                    scores[rows[starts]] += np.add.reduceat(
                        weights[buckets] * counts, starts
                    )
            predicted = pa.array(languages, pa.string()).take(log_joint.argmax(axis=0))
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            return pa.record_batch(
                {"lang_pred": predicted, "score": posterior}
            ).to_struct_array()

        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if languages:
            prediction = F.when(
                _has_letter(clean_text()), classify(clean_text())
            ).otherwise(prediction)
        return docs.select(*keep_columns, F.inline(F.array(prediction)))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts documents."""
    totals: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        bucket_counts = totals.pop(language)
        buckets = np.flatnonzero(bucket_counts)
        columns = [pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]]
        return pa.record_batch(columns, ["lang", "bucket", "count"])

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if language not in totals:
                if len(totals) == LANGUAGES_IN_MEMORY:
                    yield flush(min(totals, key=lambda lang: totals[lang][-1]))
                totals[language] = np.zeros(2**hasher.bits + 1, np.int64)
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals[language][-1] += len(texts)
            for _, buckets, counts in hasher.sparse_counts(texts):
                np.add.at(totals[language], buckets, counts)
    yield from map(flush, list(totals))
