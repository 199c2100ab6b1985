"""Run corpus pipeline stages with checkpoints so that an interrupted job can resume.

Each stage attempt writes its table to a unique path, and a marker file records that path once the
write completes. Tables are therefore never overwritten, and partial output is never read.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtform.llm.tables import read_corpus_table
from courtform.sources.files import read_marker, write_json

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's output ``rows``, read from the Parquet table at ``path``."""

    name: str
    path: str
    rows: DataFrame


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> list[StageResult]:
    """Run named stages in order on the ``documents`` in ``data_dir``, checkpointing each output.

    A stage is skipped if ``out_dir`` has its checkpoint for the same input table. Inputs are
    compared by path only, so use a new ``out_dir`` when the documents, the labels or a stage's
    settings have changed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    source_path = str(data_dir)
    results = []
    for name, stage in stages:
        prefix = f"{str(out_dir).rstrip('/')}/{name}"
        marker = read_marker(spark, f"{prefix}.json")
        if marker.get("source") != source_path:
            output = stage(spark, docs, data_dir)
            path = f"{prefix}-{uuid.uuid4().hex[:12]}.parquet"
            output.write.parquet(path)
            marker = {
                "source": source_path,
                "path": path,
                "schema": output.schema.jsonValue(),
            }
            write_json(spark, f"{prefix}.json", marker)
        source_path = marker["path"]
        docs = spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            source_path
        )
        results.append(StageResult(name, source_path, docs))
    return results
