"""Helpers for reading corpus tables and locating vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

PARTITIONS_SETTING = "spark.courtform.corpusPartitions"

# Spark's default batch sizes assume narrow rows. With whole documents, each batch takes tens of
# megabytes in the reader, the same again off-heap, and again in the Python worker.
SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": 7 << 20,
}


def use_small_batches(spark: SparkSession) -> None:
    """Set small Parquet and Arrow batch sizes, unless the session already configures them."""
    for config_key, size in SMALL_BATCHES.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, size)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory on any file system.

    A row group can only be read by one task. If the documents table has too few row groups, set
    ``spark.courtform.corpusPartitions`` to repartition it into that many partitions.
    """
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    num_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    return (
        df.repartition(int(num_partitions))
        if num_partitions and name == "documents"
        else df
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
