"""Streaming results match batch results regardless of ordering, batching, restarts and replays."""

import random
from pathlib import Path

import pytest

from courtform.cli import main
from courtform.jobs.training import load_examples
from tests.compare import INPUT_TABLES
from tests.league import body, read_rows, make_response, write_rows


def split_into_random_batches(
    source_dir: str, table: str, feed_dir: Path, num_batches: int
) -> list[list[dict]]:
    """Copy the other tables to ``feed_dir`` and split ``table`` into random batches of rows."""
    for name in set(INPUT_TABLES) - {table}:
        write_rows(feed_dir, name, read_rows(source_dir, name))
    rows = read_rows(source_dir, table)
    random.Random(8).shuffle(rows)
    return [rows[i::num_batches] for i in range(num_batches)]


def inject_failure_after(monkeypatch, target, name: str) -> None:
    """Patch a function to raise after it completes, simulating a job killed at that point."""
    original = getattr(target, name)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, name, call_then_fail)


def test_streaming_load_with_all_fields_evolves_schema(spark, out, tmp_path):
    def ingest_batch(batch_name: str, *rows: tuple[int, int, dict]) -> None:
        responses = [
            make_response(*ids, body(("A", statistics))) for *ids, statistics in rows
        ]
        feed_dir = write_rows(tmp_path, "payloads", responses, batch_name)
        main(["stream", "box-load", feed_dir, out.folder, "--all-fields"], spark)

    ingest_batch(
        "a", (5, 1, {"points": 1, "bench": 3}), (6, 2, {"points": 2, "bench": 4})
    )
    ingest_batch("b", (4, 1, {"points": 9, "arena": "x"}), (7, 3, {"lead": 5}))
    stored_df = out.read_whole("box_traditional")[
        ["gameId", "points", "arena", "bench", "lead"]
    ]
    assert sorted(stored_df.collect()) == [
        (1, 9, "x", None, None),
        (2, 2, None, 4, None),
        (3, None, None, None, 5),
    ]
