"""An n-gram language model backed by a log-frequency Bloom filter.

A text is scored by probing the filter for its quantised n-gram counts and interpolating across
orders. A model within the size limit is broadcast, so scoring needs no shuffle. A larger model stays
distributed: each block of texts sends its distinct n-grams to their shards and is scored from the
lookup results, giving identical scores. The texts themselves are never shuffled. When a corpus is
scored by its own model, its n-grams are shuffled only once, for both counting and lookup.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtform.llm.bloom import expected_counts
from courtform.llm.columns import clean_text
from courtform.llm.ngram_counts import (
    PARTIAL_COUNT_COLUMNS,
    Counts,
    Tally,
    TextCounts,
    repartition_by_shard,
    pack_shard_and_tag,
    build_count_shards,
    merge_shard_counts,
    ngram_keys,
)
from courtform.llm.texts import (
    byte_slices,
    split_batches_by_key,
    lengths_to_offsets,
    positions_in_runs,
)
from courtform.llm.varints import (
    deflated,
    decompress_values,
    encode_varints,
    decode_delta_varints,
    decode_varints,
)
from courtform.operators.keyed import union_by_name
from courtform.session import new_scratch_path, release_shuffles, snapshot
from courtform.sources.files import qualify_path

SCORE_BATCH_BYTES = 2 << 20
PROBE_BATCH_BYTES = 1 << 18
BUCKET_BYTES = 12 << 20
MAX_BUCKETS = 100_000
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
STORED_SHARD_COLUMNS = (
    "shard",
    "bits",
    "tokens",
    "token_counts",
    "misread",
    "true_levels",
)
LOOKUP_RESULT_COLUMNS = ("levels", "token_counts", "token_levels")
LOOKUP_RESULT_SCHEMA = ", ".join(
    ["shard int, block long", *(f"{name} binary" for name in LOOKUP_RESULT_COLUMNS)]
)
TOTAL_COLUMNS = ("n_tokens", "n_distinct")

# Block size as a multiple of SCORE_BATCH_BYTES. A block deduplicates its n-grams and sends one row
# per shard, so larger blocks shuffle less data but use more worker memory.
RUNS_PER_BLOCK = 3

# Approximate size of a trigram model as a fraction of the bytes of prose it was trained on.
MODEL_SHARE = 0.5


@dataclass(frozen=True)
class NgramSettings:
    """Settings for a model of all n-grams up to ``order``.

    Each order is interpolated with the one below. The estimate for a context seen ``c`` times has
    weight ``context_weight * c / (c + context_prior)``. Unigrams use add-one smoothing. There is
    about one shard per ``shard_text_bytes`` of training text.
    """

    order: int = 3
    context_weight: float = 0.5
    context_prior: float = 8.0
    shard_text_bytes: int = 6 << 20
    max_broadcast_bytes: int = 192 << 20

    def __post_init__(self):
        if (
            self.order < 1
            or self.context_prior <= 0
            or not 0 <= self.context_weight < 1
        ):
            raise ValueError(f"invalid settings: {self}")

    def shards_for(self, text_bytes: int) -> int:
        return text_bytes // self.shard_text_bytes + 1


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the ``shards`` table and the total and distinct training token counts."""

    settings: NgramSettings
    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_distinct: int
    size_bytes: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> "NgramModel":
        """Fit a model on ``docs``, including duplicates. A null or empty text adds one end token."""
        return cls._fit(docs, settings, settings.shards_for(_total_text_bytes(docs)))

    @classmethod
    def _fit(
        cls, docs: DataFrame, settings: NgramSettings, n_shards: int
    ) -> "NgramModel":
        texts = docs.select(clean_text().alias("text"))
        with release_shuffles(docs.sparkSession):
            shards = snapshot(build_count_shards(texts, settings.order, n_shards))
        totals = shards.groupBy().sum(*TOTAL_COLUMNS, "size_bytes").first()
        return cls(settings, shards.select(*STORED_SHARD_COLUMNS), n_shards, *totals)

    def score(
        self, docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``passthrough_cols`` and ``score``, the log10 probability of its text.

        Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the
        log10 probability from exact unigram counts with add-one smoothing. A null or empty text is
        scored as just the end token. A model fitted on an empty corpus returns 0 for both scores.
        """
        texts = _select_text_and_passthrough(docs, passthrough_cols)
        scorer = _Scorer(self.settings, self.n_tokens + self.n_distinct + 1)
        if self.size_bytes <= self.settings.max_broadcast_bytes:
            scored = self._score_by_broadcast(texts, scorer)
        else:
            scored = self._score_by_exchange(texts, scorer)
        return scored.select("carried.*", "scores.*")

    def _score_by_broadcast(self, texts: DataFrame, scorer: "_Scorer") -> DataFrame:
        (shards,) = self.shards.toArrow().sort_by("shard").combine_chunks().to_batches()
        broadcast_shards = texts.sparkSession.sparkContext.broadcast(shards)

        @F.arrow_udf(SCORE_SCHEMA)
        def score_texts(text_batch: pa.Array) -> pa.Array:
            counts = Counts.of(broadcast_shards.value)
            row_slices = byte_slices(text_batch, SCORE_BATCH_BYTES)
            key_batches = (
                ngram_keys(text_batch[row_slice], scorer.settings.order)
                for row_slice in row_slices
            )
            return pa.concat_arrays(
                [scorer.score(*keys, counts) for keys in key_batches]
            )

        return texts.select("carried", score_texts("text").alias("scores"))

    def _score_by_exchange(self, texts: DataFrame, scorer: "_Scorer") -> DataFrame:
        n_buckets = _estimate_bucket_count(texts)
        blocks = _materialize_bucketed(_in_blocks(texts), n_buckets)
        probes = _build_shard_probes(
            blocks, self.settings.order, self.n_shards, with_counts=False
        )
        with release_shuffles(texts.sparkSession):
            lookup_results = snapshot(
                _lookup_stored_shards(probes, self.shards, self.n_shards)
            )
        return _score_blocks(
            texts,
            _join_lookup_results(blocks, lookup_results, n_buckets),
            scorer,
            self.n_shards,
        )


def score_corpus(
    docs: DataFrame,
    is_train: Column,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Fit a model on the rows where ``is_train`` is true (null is false) and score all ``docs``.

    Returns the output of :meth:`NgramModel.score` plus the model's ``train_tokens``. A model
    estimated to exceed the broadcast limit is never stored: each shard is built and queried from
    the same shuffled rows.
    """
    is_train = F.coalesce(is_train, F.lit(False))
    text_bytes = _total_text_bytes(docs.filter(is_train))
    n_shards = settings.shards_for(text_bytes)
    if MODEL_SHARE * text_bytes <= settings.max_broadcast_bytes:
        model = NgramModel._fit(docs.filter(is_train), settings, n_shards)
        scored = model.score(docs, passthrough_cols)
        n_tokens = model.n_tokens
    else:
        train_texts, holdout_texts = (
            _select_text_and_passthrough(docs.filter(condition), passthrough_cols)
            for condition in (is_train, ~is_train)
        )
        scored, n_tokens = _count_and_score(
            train_texts, holdout_texts, settings, n_shards
        )
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


@dataclass(frozen=True)
class _Answers:
    """Shard lookup results for one block's n-grams, used in place of the full :class:`Counts`."""

    ngram_levels: Tally
    token_counts: Tally
    token_levels: Tally
    n_shards: int

    @classmethod
    def to(cls, block_counts: TextCounts, lookup_results: pa.RecordBatch) -> "_Answers":
        values = (
            decode_varints(decompress_values(lookup_results[name]))[0].view(np.int64)
            for name in LOOKUP_RESULT_COLUMNS
        )
        keys = (
            block_counts.ngrams.keys,
            block_counts.tokens.keys,
            block_counts.tokens.keys,
        )
        return cls(*map(Tally, keys, values), block_counts.n_shards)

    def of_ngrams(self, keys: np.ndarray) -> np.ndarray:
        # Lookups are several times faster for sorted keys than for unsorted keys.
        unique_keys, inverse = np.unique(
            pack_shard_and_tag(keys, self.n_shards), return_inverse=True
        )
        return self.ngram_levels.of(unique_keys)[inverse]

    def of_tokens(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.token_counts.of(keys), self.token_levels.of(keys)


@dataclass(frozen=True)
class _Scorer:
    settings: NgramSettings
    smoothed_total: int

    def score(
        self, ngrams: list, lengths: np.ndarray, counts: Counts | _Answers
    ) -> pa.StructArray:
        positions = positions_in_runs(lengths)
        starts = lengths_to_offsets(lengths)[:-1]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(positions > 0, values, 0), starts)

        unique_tokens, inverse = np.unique(ngrams[0], return_inverse=True)
        exact_counts, levels = (
            values[inverse] for values in counts.of_tokens(unique_tokens)
        )
        probability = (expected_counts(levels) + 1) / self.smoothed_total
        for context_length, keys in enumerate(ngrams[1:], start=1):
            # An n-gram cannot be more frequent than its prefix or suffix. This bound avoids most
            # probes and removes most false positives.
            context_levels = np.where(
                positions >= context_length, np.roll(levels, 1), 0
            )
            levels = np.minimum(levels, context_levels)
            candidates = np.flatnonzero(levels)
            levels[candidates] = np.minimum(
                levels[candidates], counts.of_ngrams(keys[candidates])
            )
            context_counts = expected_counts(context_levels)
            scale = self.settings.context_weight / (
                context_counts + self.settings.context_prior
            )
            probability = (
                scale * expected_counts(levels)
                + (1 - scale * context_counts) * probability
            )
        scores = {
            "n_tokens": lengths - 1,
            "n_known": sum_per_text(exact_counts > 0),
            "base_score": sum_per_text(
                np.log10((exact_counts + 1) / self.smoothed_total)
            ),
            "score": sum_per_text(np.log10(np.minimum(probability, 1))),
        }
        return pa.record_batch(scores).to_struct_array()


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(clean_text()))).first()[0] or 0


def _select_text_and_passthrough(
    docs: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    return docs.select(
        F.struct(*passthrough_cols).alias("carried"), clean_text().alias("text")
    )


def _count_and_score(
    train_texts: DataFrame,
    holdout_texts: DataFrame,
    settings: NgramSettings,
    n_shards: int,
) -> tuple[DataFrame, int]:
    """Fit on ``train_texts`` and return the scores of both inputs and the training token count."""
    split_blocks = (
        _in_blocks(texts).withColumns(
            {"block": 2 * F.col("block") + split_id, "side": F.lit(split_id)}
        )
        for split_id, texts in enumerate([train_texts, holdout_texts])
    )
    n_buckets = _estimate_bucket_count(train_texts.union(holdout_texts))
    blocks = _materialize_bucketed(union_by_name(split_blocks), n_buckets)
    counts = _build_shard_probes(
        blocks.filter("side = 0"), settings.order, n_shards, with_counts=True
    )
    probes = _build_shard_probes(
        blocks.filter("side = 1"), settings.order, n_shards, with_counts=False
    )
    with release_shuffles(train_texts.sparkSession):
        lookup_results = snapshot(
            _count_and_lookup(union_by_name([counts, probes]), n_shards)
        )
    n_tokens, n_distinct = lookup_results.groupBy().sum(*TOTAL_COLUMNS).first()
    scorer = _Scorer(settings, n_tokens + n_distinct + 1)
    scored = _score_blocks(
        train_texts,
        _join_lookup_results(blocks, lookup_results, n_buckets),
        scorer,
        n_shards,
    )
    return scored.select("carried.*", "scores.*"), n_tokens


def _in_blocks(texts: DataFrame) -> DataFrame:
    """Serialize consecutive rows into compressed, size-bounded blocks keyed by ``block`` id."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for row_slice in byte_slices(
                batch["text"], RUNS_PER_BLOCK * SCORE_BATCH_BYTES
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, batch.schema, options=write_options
                ) as writer:
                    writer.write(batch[row_slice])
                serialized = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"block": [next(block_ids)], "rows": [serialized]}
                )

    return texts.mapInArrow(serialize_blocks, "block long, rows binary")


def _estimate_bucket_count(texts: DataFrame) -> int:
    return min(_total_text_bytes(texts) // BUCKET_BYTES + 1, MAX_BUCKETS)


def _materialize_bucketed(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Write a snapshot bucketed by ``block``. Neither the write nor a join on that key shuffles it."""
    spark = blocks.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    path = qualify_path(spark, new_scratch_path(spark, "blocks"))
    # Bucketed writes must go through the catalog. The files remain after the table is dropped.
    blocks.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_blocks = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def _deserialize_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()


def _build_shard_probes(
    blocks: DataFrame, order: int, n_shards: int, with_counts: bool
) -> DataFrame:
    """Return the distinct n-grams and unigrams for each ``block`` and ``shard``."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["block"], batch["rows"]):
                keys = ngram_keys(_deserialize_block(block)["text"], order)
                probes = TextCounts.of(*keys, n_shards).by_shard(with_counts)
                yield probes.append_column("block", pa.repeat(block_id, len(probes)))

    binary_columns = PARTIAL_COUNT_COLUMNS if with_counts else PARTIAL_COUNT_COLUMNS[:2]
    schema = ", ".join(
        ["shard int", *(f"{name} binary" for name in binary_columns), "block long"]
    )
    return blocks.mapInArrow(build_probes, schema)


def _lookup_stored_shards(
    probes: DataFrame, shards: DataFrame, n_shards: int
) -> DataFrame:
    """Look up probes in stored shards. Each shard row sorts first, so its probes can be streamed."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_key(batches, "shard"):
            if batch["bits"][0].is_valid:
                counts, batch = Counts.of(batch[:1]), batch[1:]
            yield from _lookup_probes(batch, counts)

    shards_and_probes = repartition_by_shard(
        union_by_name([probes, shards]), n_shards
    ).sortWithinPartitions("shard", "block")
    return shards_and_probes.mapInArrow(lookup_partition, LOOKUP_RESULT_SCHEMA)


def _count_and_lookup(probes: DataFrame, n_shards: int) -> DataFrame:
    """Build each shard in memory and look up its probes. Its first result row holds its totals.

    Rows with counts are duplicated after the shuffle. Spark's sort, which can spill to disk, then
    lets a task read them once for counting and again for lookup.
    """

    def count_and_lookup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = merge_shard_counts(0, [])
        for step, step_batches in groupby(
            split_batches_by_key(batches, "step"),
            lambda batch: batch["step"][0].as_py(),
        ):
            if step == 0:
                shard = merge_shard_counts(0, step_batches)
                continue
            counts, totals = Counts.of(shard), {
                name: shard[name][0].as_py() for name in TOTAL_COLUMNS
            }
            for lookup_results in (
                result
                for batch in step_batches
                for result in _lookup_probes(batch, counts)
            ):
                is_first = np.arange(len(lookup_results)) == 0
                for name in TOTAL_COLUMNS:
                    lookup_results = lookup_results.append_column(
                        name, is_first * totals.pop(name, 0)
                    )
                yield lookup_results

    steps = F.explode(F.sequence(F.isnull("tag_counts").cast("int"), F.lit(1)))
    exploded_probes = repartition_by_shard(probes, n_shards).withColumn("step", steps)
    schema = ", ".join(
        [LOOKUP_RESULT_SCHEMA, *(f"{name} long" for name in TOTAL_COLUMNS)]
    )
    return exploded_probes.sortWithinPartitions("step").mapInArrow(
        count_and_lookup_partition, schema
    )


def _lookup_probes(probes: pa.RecordBatch, counts: Counts) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's level and each unigram's count and level, preserving probe order."""
    for batch in (
        probes[row_slice]
        for row_slice in byte_slices(probes["tags"], PROBE_BATCH_BYTES)
    ):
        tags, tag_offsets = decode_delta_varints(batch["tags"])
        tokens, token_offsets = decode_delta_varints(batch["tokens"])
        encoded = [
            encode_varints(counts.levels(tags), tag_offsets),
            *(
                encode_varints(values, token_offsets)
                for values in counts.of_tokens(tokens)
            ),
        ]
        columns = [batch["shard"], batch["block"], *map(deflated, encoded)]
        yield pa.record_batch(columns, ["shard", "block", *LOOKUP_RESULT_COLUMNS])


def _join_lookup_results(
    blocks: DataFrame, lookup_results: DataFrame, n_buckets: int
) -> DataFrame:
    """Join bucketed blocks to their lookup results, shuffling only the results."""
    result_list = F.collect_list(F.struct("shard", *LOOKUP_RESULT_COLUMNS)).alias(
        "answers"
    )
    results_by_block = (
        lookup_results.repartition(n_buckets, "block").groupBy("block").agg(result_list)
    )
    return blocks.join(results_by_block.hint("merge"), "block").select(
        "rows", "answers"
    )


def _score_blocks(
    texts: DataFrame, joined_blocks: DataFrame, scorer: _Scorer, n_shards: int
) -> DataFrame:
    """Return ``carried`` and ``scores`` for each row in the blocks. ``texts`` supplies the schema."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lookup_results in zip(
                map(_deserialize_block, batch["rows"]), batch["answers"]
            ):
                # Sorting by shard aligns the lookup results with the block's keys.
                sorted_results = pa.RecordBatch.from_struct_array(
                    lookup_results.values
                ).sort_by("shard")
                keys = ngram_keys(block["text"], scorer.settings.order)
                scores = scorer.score(
                    *keys, _Answers.to(TextCounts.of(*keys, n_shards), sorted_results)
                )
                yield pa.record_batch({"carried": block["carried"], "scores": scores})

    schema = (
        texts.select("carried")
        .schema.toNullable()
        .add("scores", StructType.fromDDL(SCORE_SCHEMA))
    )
    return joined_blocks.mapInArrow(score_partition, schema)
