"""Loads decode each response once, handle late arrivals, and preserve the ledger on failure."""

import random

import pyarrow as pa
import pytest

from courtform.cli import main
from courtform.defaults import RUN_DAY
from courtform.jobs import ingest
from courtform.jobs.backlog import find_missing_box_scores
from courtform.jobs.ingest import load_box_scores
from courtform.sources.store import Store
from tests.league import OPEN_SEASON, body, game, make_response, write_rows

TWO_TEAM_BODY = body(("A", {"points": 1}), ("B", {"points": 2, "assists": 3}))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends responses to the feed and returns the full feed."""

    def append_responses(*responses: dict):
        folder = write_rows(
            tmp_path, "payloads", list(responses), str(responses[0]["payload_id"])
        )
        return Store(spark, folder).read("payloads")

    return append_responses


@pytest.fixture
def decoded(monkeypatch) -> list[set]:
    """Record the payload IDs that each load passes to the decoder."""
    decoded_ids, original_decode = [], ingest.decode

    def decode_spy(responses, all_fields):
        decoded_ids.append({row.payload_id for row in responses.collect()})
        return original_decode(responses, all_fields)

    monkeypatch.setattr(ingest, "decode", decode_spy)
    return decoded_ids


def test_backlog_reports_reason_for_each_missing_box_score(spark, out, land, tmp_path):
    assert find_missing_box_scores(out).isEmpty()
    game_rows = [
        game(n, RUN_DAY, "A", "B", None if n == 5 else 100) for n in range(1, 7)
    ]
    games_df = Store(spark, write_rows(tmp_path, "games", game_rows)).games()
    # A payload ID ending in 9 marks the request's tenth attempt.
    payloads = {
        1: (1, TWO_TEAM_BODY),
        8: (2, "{}"),
        9: (2, ""),
        19: (3, ""),
        20: (3, "{}"),
        21: (6, TWO_TEAM_BODY),
    }
    payloads |= {
        22: (7, TWO_TEAM_BODY),
        23: (7, TWO_TEAM_BODY),
        24: (7, ""),
        25: (8, ""),
    }
    feed_df = land(
        *(make_response(payload_id, *args) for payload_id, args in payloads.items())
    )
    load_box_scores(feed_df, out, games_df.filter("gameId < 6"))
    out.replace_seasons("games", games_df, [OPEN_SEASON])

    main(["backlog", out.folder, "--out", out.path("backlog")], spark)
    rows = (
        spark.read.parquet(out.path("backlog"))
        .filter("family = 'traditional'")
        .collect()
    )
    assert sorted(row[2:] for row in rows) == [
        (2, "gave_up", 0, 2, "empty"),
        (3, "failing", 0, 2, "no_teams"),
        (4, "unfetched", 0, 0, None),
        (5, "unplayed", 0, 0, None),
        (6, "ready", 1, 0, None),
        (7, "no_game", 2, 1, "empty"),
    ]
    assert find_missing_box_scores(out.only(["2019-20"])).isEmpty()
