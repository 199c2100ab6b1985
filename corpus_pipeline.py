"""Filter, deduplicate, redact and pack raw documents into training sequences.

Each stage consumes the full output of the previous stage. Results are written to shared storage as
Parquet and read back, so losing an executor recomputes at most one stage. The quality rules drop
null and empty texts, deduplication drops duplicate rows, and extra columns pass through to the
packing stage. Empty input produces empty output.

The command line takes the corpus directory and an output directory for the stage tables. Rerunning
with the same directories skips completed stages.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.llm.compression import CompressionClassifier
from courtform.llm.packing import SequencePacker
from courtform.llm.pii import Bootstrapper
from courtform.llm.rules import QualityRules
from courtform.llm.simhash import SimHash
from courtform.llm.staging import run_stages
from courtform.llm.tables import (
    read_corpus_table,
    get_tokenizer_path,
    use_small_batches,
)
from courtform.session import build_session, new_scratch_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression classifier fitted on the labels in ``sf_dir``."""
    use_small_batches(spark)
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return CompressionClassifier.fit(labelled_docs, labels).keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and the rules' weighted vote."""
    use_small_batches(spark)
    return QualityRules().keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    If several rows share that id, only one is kept. A null id is kept only if the cluster has no
    non-null id. Null and empty texts are treated as duplicates of each other.
    """
    use_small_batches(spark)
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type and update ``n_chars`` for changed texts. No rows are dropped."""
    use_small_batches(spark)
    return Bootstrapper().learn(docs).redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 1,024-token sequences, with token ids and their CRC-32.

    Rows with null or duplicate ids are also packed. A null or empty text becomes one EOS token.
    """
    use_small_batches(spark)
    segments = SequencePacker(max_tokens=1024).pack(
        docs, get_tokenizer_path("byte_bpe_50k.json")
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))[-1].rows


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "source", help="the folder with the tables documents and labels"
    )
    parser.add_argument("target", help="the folder for each stage's table")
    args = parser.parse_args(argv)
    for result in run_stages(
        spark or build_session(), STAGES, args.source, args.target
    ):
        print(result.name, result.rows.count(), result.path, sep="\t")


if __name__ == "__main__":
    main()
