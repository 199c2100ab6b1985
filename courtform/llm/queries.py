"""Queries that run each operator on a full table and return results small enough to compare.

Operators that train a model hold out one fold of the documents, selected by the CRC-32 of the id,
so their results show performance on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.llm.bpe import BytePairCodec
from courtform.llm.chat import ChatFormat
from courtform.llm.columns import in_fold
from courtform.llm.compression import CompressionClassifier
from courtform.llm.identifiers import BASE_KINDS
from courtform.llm.language import LanguageClassifier
from courtform.llm.lexical import LexicalSearch
from courtform.llm.ngram_model import score_corpus
from courtform.llm.packing import SequencePacker
from courtform.llm.pii import Bootstrapper
from courtform.llm.rules import QualityRules
from courtform.llm.search import SegmentSearch, quantize_vector
from courtform.llm.simhash import SimHash
from courtform.llm.tables import read_corpus_table, get_tokenizer_path
from courtform.llm.urls import ALLOW, BLOCK, UrlFilter, create_rule_table

# Allow/block rules for the crawl. Each matches a host and its subdomains, plus a path prefix.
URL_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = SimHash().groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each conversation into one masked training example per participant."""
    return ChatFormat().rotate(read_corpus_table(spark, data_dir, "conversations"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts by kind.

    ``base_sha256`` is the digest of the span list excluding learned identifiers.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    result = Bootstrapper().learn(read_corpus_table(spark, data_dir, "documents"))
    return result.spans().select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model.

    The model is trained on six of seven folds.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return score_corpus(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vectors (quantized to 1/1024) by inner product for every 100th id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return SegmentSearch(k=10).top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on two thirds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 3, 1)
    classifier = CompressionClassifier.fit(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 1,024-token sequences and the CRC-32 of its ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = SequencePacker().pack(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    classifier = LanguageClassifier.fit(docs.filter(~held_out))
    return classifier.predict(docs, ["doc_id", held_out.alias("held_out")])


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals and whether it passes the weighted rule vote."""
    scored = QualityRules().judge(read_corpus_table(spark, data_dir, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "posterior")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    return UrlFilter(create_rule_table(spark, URL_RULES)).judge(
        read_corpus_table(spark, data_dir, "pages")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item's top 10 documents by BM25, to find possible contamination."""
    items, docs = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return LexicalSearch(k=10).top_k(items, docs)
