"""Test that raw extracts produce the same store as the Parquet feed, using synthetic files."""

import json
import shutil
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from courtform.cli import main
from courtform.defaults import RUN_DAY
from courtform.jobs.ingest import ingest
from courtform.plans.streams_sql import STREAM_BOX_LOAD, STREAM_GAME_PAIRING
from courtform.schema import SCHEMAS
from courtform.sources.box_rows import summarize_loaded_games
from courtform.sources.extracts import ExtractFeed, parse_row_sets
from courtform.sources.store import BOX_TABLES, STORED_TABLES
from tests.compare import assert_same_rows, run_sql
from tests.league import OPEN_SEASON, read_rows

GAME_LOG_COLUMNS = SCHEMAS["game_log"].names


def write(path: Path, *documents) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(json.dumps(doc, default=datetime.isoformat) for doc in documents)
    )


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> ExtractFeed:
    logs_by_path = defaultdict(list)
    payloads_by_path = defaultdict(list)
    for row in read_rows(odd_dir, "game_log"):
        partition_dir = (
            "season={season}/season_type={season_type}/day={fetched_at:%F}".format(
                **row
            )
        )
        logs_by_path[f"{partition_dir}/{row['ingest_seq'] % 3}.json"].append(row)
    for path, rows in logs_by_path.items():
        headers = ["unasked", *GAME_LOG_COLUMNS][:: -1 if "Playoffs" in path else 1]
        row_set = [list(map(row.get, headers)) for row in rows]
        write(
            tmp_path / "feed/game_log" / path, {"headers": headers, "rowSet": row_set}
        )
    for row in read_rows(odd_dir, "payloads"):
        payloads_by_path["season={season}/family={family}/0.json".format(**row)].append(
            row
        )
    for path, rows in payloads_by_path.items():
        write(tmp_path / "feed/payloads" / path, *rows)
    return ExtractFeed(spark, str(tmp_path / "feed"))


def test_extracts_match_parquet_under_filters_and_pack_into_partitions(
    spark, odd, feed
):
    log_df = feed.read("game_log")
    for condition in (
        "season_type = 'Playoffs'",
        "true",
        "season IN ('2019-20', 'x')",
        "PTS > 99",
    ):
        assert_same_rows(
            log_df.filter(condition), odd.read("game_log").filter(condition)
        )
    assert_same_rows(feed.read("payloads"), odd.read("payloads"))

    reader = (
        spark.read.format("row_sets").schema("PTS long").option("task_bytes", 100_000)
    )
    assert reader.load(f"{feed.folder}/game_log").rdd.getNumPartitions() == 4


def test_single_season_ingest_prunes_partitions_and_matches_parquet(odd, out, feed):
    for name in (
        "game_log/season=2019-20/0.json",
        "payloads/season=2019-20/family=misc/0.json",
    ):
        write(Path(feed.folder, name), "corrupted on purpose")
    extract_store = out.inside("raw")
    parquet_store = out.inside("plain")
    report_df = ingest(feed, extract_store, RUN_DAY, [OPEN_SEASON])
    assert_same_rows(report_df, ingest(odd, parquet_store, RUN_DAY, [OPEN_SEASON]))
    for name in (*STORED_TABLES, "quarantine"):
        assert_same_rows(extract_store.read(name), parquet_store.read(name))


@pytest.mark.parametrize(
    "document, complaint",
    [
        (
            {"headers": GAME_LOG_COLUMNS[1:], "rowSet": []},
            "lacks the columns ingest_seq",
        ),
        ({"headers": GAME_LOG_COLUMNS, "rowSet": [[1, 2]]}, "shorter"),
        ({"headers": GAME_LOG_COLUMNS, "rowSet": [[1.5, *[None] * 9]]}, "truncated"),
    ],
)
def test_data_source_error_names_malformed_file(spark, tmp_path, document, complaint):
    write(tmp_path / "game_log/season=x/bad.json", document)
    with pytest.raises(
        Exception, match=f"bad.json is no usable extract: .*{complaint}"
    ):
        ExtractFeed(spark, str(tmp_path)).read("game_log").collect()


def test_streams_process_new_files_after_restart(spark, odd, out, feed, tmp_path):
    landing_dir = str(tmp_path / "landed")
    odd.copy_to(out, BOX_TABLES)
    for late_patterns in (["1.json", "season_type=Playoffs", "family=misc"], []):
        ignore_late_files = shutil.ignore_patterns(*late_patterns)
        shutil.copytree(
            feed.folder, landing_dir, ignore=ignore_late_files, dirs_exist_ok=True
        )
        for job in ("games", "box-load"):
            main(
                [
                    "stream",
                    job,
                    landing_dir,
                    out.folder,
                    "--extracts",
                    f"--run-day={RUN_DAY}",
                ],
                spark,
            )
    assert_same_rows(out.games(), run_sql(odd.folder, STREAM_GAME_PAIRING))
    assert_same_rows(
        summarize_loaded_games(out).drop("run_no"), run_sql(odd.folder, STREAM_BOX_LOAD)
    )


def test_parse_row_sets_matches_data_source(spark, odd, feed):
    files_df = spark.read.text(
        f"{feed.folder}/game_log", wholetext=True, recursiveFileLookup=True
    )
    assert_same_rows(
        parse_row_sets(files_df, SCHEMAS["game_log"]), odd.read("game_log")
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        (
            json.dumps({"headers": GAME_LOG_COLUMNS[1:], "rowSet": []}),
            "lacks the column ingest_seq",
        ),
        (json.dumps({"headers": GAME_LOG_COLUMNS, "rowSet": [[1, 2]]}), "does not fit"),
        (
            json.dumps({"headers": GAME_LOG_COLUMNS, "rowSet": [[1.5, *[None] * 9]]}),
            "wrong type",
        ),
        (
            json.dumps({"headers": GAME_LOG_COLUMNS, "rowSet": [[None] * 10] * 2})[
                :-20
            ],
            "no whole document",
        ),
        ("<html>", "no whole document"),
    ],
    ids=["column", "row", "type", "cut", "html"],
)
def test_parse_row_sets_error_names_malformed_file(spark, tmp_path, text, complaint):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(
        Exception, match=f"bad.json is no usable extract: .*{complaint}"
    ):
        parse_row_sets(
            spark.read.text(str(tmp_path), wholetext=True), SCHEMAS["game_log"]
        ).collect()
