"""Text quality classification by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The bytes saved by the good
dictionary relative to the bad one, per input byte, are mapped to a probability by Platt scaling.
Texts are compressed in short chunks, because back-references in a long text would otherwise soon
point into the text itself instead of the dictionary.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtform.llm.columns import clean_text
from courtform.llm.texts import as_bytes
from courtform.session import snapshot

CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 5

# Short texts are noisy, so each saving rate is smoothed with this many bytes of average good text.
PRIOR_BYTES = 256

# Segment and match lengths for dictionary training, fixed because the parameter search is slow.
DICTIONARY_TRAINING_PARAMS = {"k": 200, "d": 8, "level": COMPRESSION_LEVEL}


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: (bad, good) dictionaries, good text's mean saving rate, Platt coefficients."""

    dictionaries: tuple[bytes, bytes]
    usual_saving: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 2000,
        sample_bytes: int = 32 << 20,
        dictionary_bytes: int = 112_640,
    ) -> "CompressionClassifier":
        """Train on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

        Training uses a hash-based sample of at most ``sample_rows`` whole documents per class;
        sampling also stops once a class reaches ``sample_bytes`` of text. Scores are calibrated out
        of fold, weighted to the class proportions of all labels. Other label values, null ids, and
        ids with conflicting labels or no document are ignored; duplicate labels and ids count once.
        If either class is missing, every text scores the smoothed fraction of good labels, which is
        0.5 when there are no labels.
        """
        labels_by_doc = labels.filter(F.col("quality").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        mean_labels = labels_by_doc.agg(
            F.avg(F.col("quality").cast("int")).alias("label")
        )
        doc_ids = docs.select("doc_id").distinct()
        valid_labels = snapshot(
            mean_labels.filter("label IN (0, 1)").join(doc_ids, "doc_id")
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        n_bad = class_counts.get(0, 0)
        n_good = class_counts.get(1, 0)
        if not (n_bad and n_good):
            return cls((b"", b""), 0.0, 0.0, float(np.log((n_good + 1) / (n_bad + 1))))

        texts, is_good = _sample_by_class(docs, valid_labels, sample_rows, sample_bytes)
        savings = np.zeros(len(texts))
        folds = np.arange(len(texts)) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            is_train = folds != fold
            dictionaries = _train_dictionaries(
                texts[is_train], is_good[is_train], dictionary_bytes
            )
            savings[~is_train] = _bytes_saved(texts[~is_train], dictionaries)

        sizes = np.fromiter(map(len, texts), float)
        prior = savings[is_good].sum() / max(1, sizes[is_good].sum())
        weights = np.where(is_good, n_good / is_good.sum(), n_bad / (~is_good).sum())
        coef = _calibrate(
            _smoothed_saving_rate(savings, sizes, prior),
            is_good,
            weights / weights.mean(),
        )
        return cls(
            _train_dictionaries(texts, is_good, dictionary_bytes), float(prior), *coef
        )

    def score(self, column: str = "text") -> Column:
        """Return the probability that the whole text is good.

        Null and empty texts are scored at the prior saving rate, ``usual_saving``.
        """

        @F.arrow_udf("double")
        def compression_score(texts: pa.Array, sizes: pa.Array) -> pa.Array:
            savings = _bytes_saved(as_bytes(texts), self.dictionaries)
            rates = _smoothed_saving_rate(savings, sizes.to_numpy(), self.usual_saving)
            return pa.array(_sigmoid(self.slope * rates + self.intercept))

        return compression_score(clean_text(column), F.octet_length(clean_text(column)))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self.score() >= threshold)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, n_rows: int, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample of whole texts from each class, ordered by label and id hash."""
    hashed = labels.withColumn("lot", F.xxhash64("doc_id"))
    bad, good = (
        hashed.filter(F.col("label") == label).orderBy("lot").limit(n_rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id")
    sampled = texts.groupBy("label", "lot").agg(
        F.min(clean_text().cast("binary")).alias("text")
    )
    sampled = snapshot(sampled)
    sizes = sampled.select("label", "lot", F.octet_length("text").alias("size"))
    byte_offset = F.sum("size").over(
        Window.partitionBy("label").orderBy("lot")
    ) - F.col("size")
    selected = F.broadcast(
        sizes.withColumn("before", byte_offset).filter(F.col("before") < n_bytes)
    )
    rows = sorted(sampled.join(selected, ["label", "lot"], "left_semi").collect())
    is_good = np.array([label == 1 for label, _, _ in rows])
    return np.array([bytes(text) for _, _, text in rows], object), is_good


def _chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionaries(
    texts: np.ndarray, is_good: np.ndarray, max_bytes: int
) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries with the same target size to avoid a size bias."""
    texts_by_class = [texts[~is_good], texts[is_good]]
    size = min(
        max_bytes, *(sum(map(len, class_texts)) // 2 for class_texts in texts_by_class)
    )

    def train_dictionary(examples: Sequence[bytes]) -> bytes:
        chunks = [chunk for text in examples for chunk in _chunks(text)]
        try:
            return zstandard.train_dictionary(
                size, chunks, **DICTIONARY_TRAINING_PARAMS
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few chunks, so fall back to a raw-content dictionary.
            return b"".join(chunks)[: 2 * size]

    return tuple(map(train_dictionary, texts_by_class))


def _bytes_saved(
    texts: Iterable[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return the bytes saved per text by using the good dictionary instead of the bad one."""
    zstd_bad, zstd_good = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    savings = (
        sum(len(zstd_bad(c)) - len(zstd_good(c)) for c in _chunks(text))
        for text in texts
    )
    return np.fromiter(savings, float)


def _smoothed_saving_rate(
    savings: np.ndarray, sizes: np.ndarray, prior: float
) -> np.ndarray:
    return (savings + PRIOR_BYTES * prior) / (sizes + PRIOR_BYTES)


def _calibrate(
    rates: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method on smoothed targets."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = max(rates.std(), 1e-6)
    features = np.column_stack([rates / scale, np.ones(len(rates))])
    coef = np.zeros(2)
    ridge = 1e-3
    for _ in range(100):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coef
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef -= step / max(1, np.abs(step).max())
    return float(coef[0] / scale), float(coef[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
