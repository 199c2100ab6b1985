"""Builders for small input tables. All teams, games and malformed responses are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtform.defaults import RUN_DAY
from courtform.schema import FAMILIES, MEASURES, SCHEMAS, box_table
from courtform.sources.box_rows import LINEAGE_COLUMNS
from courtform.sources.store import STORED_TABLES

# The last two codes sort differently as UTF-8 bytes than as UTF-16 code units.
TEAM_CODES = ["AAA", "aaa", 'Q"1, x ', "ＦUL", "𝐁IG"]
OPEN_SEASON = "2025-26"
NON_NUMERIC_VALUES = [None, "--", "12", "NaN", True, [1], {"points": 2}]
FETCHED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def write_rows(data_dir, name: str, rows: list[dict], part: str | None = None) -> str:
    """Write a table as a single file, or add a file named ``part`` to the table's directory."""
    schema = to_arrow_schema(SCHEMAS[name])
    if name.startswith("box_"):
        schema = pa.schema(
            [field for field in schema if field.name not in LINEAGE_COLUMNS]
        )
    path = Path(data_dir) / f"{name}.parquet"
    path = path / f"{part}.parquet" if part else path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def write_store(data_dir, **tables: list[dict]) -> str:
    """Write the given tables, plus an empty table for each store table not provided."""
    for name in {*STORED_TABLES, *tables}:
        write_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def game(
    game_id, game_date, home, away, home_points=100, away_points=90, season=OPEN_SEASON
) -> dict:
    values = season, game_id, game_date, home, home_points, away, away_points
    return dict(zip(SCHEMAS["games"].names, values))


def make_box_row(row_id, game_id, team, season=OPEN_SEASON, **measures) -> dict:
    return {
        "row_id": row_id,
        "season": season,
        "gameId": game_id,
        "teamTricode": team,
        **measures,
    }


def make_game_log_row(
    seq,
    game_id,
    team_id,
    matchup,
    game_date="2026-01-05",
    points=100,
    season=OPEN_SEASON,
):
    season_type = "Playoffs" if seq % 7 == 0 else "Regular Season"
    values = (
        seq,
        season,
        season_type,
        game_id,
        team_id,
        f"T{team_id:02}",
        game_date,
        matchup,
        points,
        FETCHED_AT,
    )
    return dict(zip(SCHEMAS["game_log"].names, values))


def make_response(
    payload_id, game_id, body, family="traditional", season=OPEN_SEASON
) -> dict:
    fetched_at = FETCHED_AT + timedelta(minutes=37 * payload_id)
    values = (
        payload_id,
        season,
        game_id,
        family,
        None,
        1 + payload_id % 10,
        fetched_at,
        body,
    )
    return dict(zip(SCHEMAS["payloads"].names, values))


def body(*teams: tuple[str, object], indent: int | None = None) -> str:
    entries = [
        {"teamTricode": code, "statistics": statistics} for code, statistics in teams
    ]
    return json.dumps({"teams": entries}, indent=indent)


def write_edge_case_league(data_dir) -> str:
    """Write three short seasons around the cutoff, skewed so ``TOUR`` has a third of the rows."""
    rng = random.Random(11)
    games = _generate_schedule(rng)
    for family in FAMILIES:
        write_rows(
            data_dir, box_table(family), _generate_box_rows(rng, games[:-12], family)
        )
    open_season_games = [
        game_row for game_row in games if game_row["season"] == OPEN_SEASON
    ]
    teams = [{"id": 0, "abbreviation": "AAA"}, {"id": 1, "abbreviation": "AAA"}]
    write_rows(data_dir, "teams", teams)
    write_rows(data_dir, "game_log", _log(open_season_games))
    write_rows(data_dir, "payloads", _generate_responses(rng, open_season_games))
    retracted_game = game(900, date(2020, 1, 1), "AAA", "OLD", season="2019-20")
    return write_rows(data_dir, "games", [*games[:-4], retracted_game])


def _generate_schedule(rng: random.Random) -> list[dict]:
    games = []
    for year in (2023, 2024, 2025):
        for i in range(70):
            teams = rng.sample(TEAM_CODES, 2)
            if i % 3:
                teams[rng.randrange(2)] = "TOUR"
            game_date = date(year, 10, 20) + timedelta(
                i // 2 + rng.choice([0, 0, 0, 6])
            )
            points = [rng.randint(95, 104), rng.randint(95, 104)]
            points = rng.choices([points, [None, None], [points[0], None]], [20, 2, 1])[
                0
            ]
            games.append(
                game(
                    len(games) + 1,
                    game_date,
                    *teams,
                    *points,
                    f"{year}-{year % 100 + 1}",
                )
            )
    return games


def _generate_measures(rng: random.Random, family: str, *missing_values) -> dict:
    if rng.random() < 0.03:
        return {}
    return {
        name: (
            rng.choice(missing_values)
            if rng.random() < 0.08
            else float(rng.randint(-1, 60))
        )
        for name in MEASURES[family]
    } | ({"usagePercentage": 1.0} if family == "advanced" else {})


def _generate_box_rows(
    rng: random.Random, games: list[dict], family: str
) -> list[dict]:
    keys = [
        (game_row["gameId"], game_row[f"{side}_TEAM_ABBREVIATION"], game_row["season"])
        for game_row in games
        if game_row["gameId"] != 150
        for side in ("HOME", "AWAY")
        if rng.random() > 0.01
    ]
    keys += [(3, "AAA ", "2023-24"), (5, "TOUR", "2024-25"), (999, "AAA", "2023-24")]
    keys += [keys[10]] * 2 + rng.sample(keys, 10)
    rows = [
        make_box_row(0, *key, **_generate_measures(rng, family, None, float("nan")))
        for key in keys
    ]
    for row in rows:
        if row["teamTricode"] == "aaa":
            row |= {
                "distance": None,
                "points": None if row["season"] == "2024-25" else 100.0,
            }
        row["chargesDrawn"] = None
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return [row | {"row_id": 3 * i} for i, row in enumerate(rows)]


def _log(games: list[dict]) -> list[dict]:
    rows = []
    for game_row in games:
        for side, matchup in (("HOME", "X vs. Y"), ("AWAY", "Y @ X")):
            code, seq = game_row[f"{side}_TEAM_ABBREVIATION"], 100 + len(rows)
            details = matchup, str(game_row["GAME_DATE"]), game_row[f"{side}_TEAM_PTS"]
            row = make_game_log_row(
                seq,
                f"{game_row['gameId']:010}",
                [*TEAM_CODES, "TOUR"].index(code),
                *details,
            )
            rows.append(row | {"TEAM_ABBREVIATION": code})
    rows += [
        rows[0],
        rows[2] | {"ingest_seq": 900},
        rows[4] | {"ingest_seq": 901, "PTS": 1},
    ]

    home, away = "X vs. Y", "Y @ X"
    invalid_ids = ["", "tmp-1", "1" * 19, "501\n", " 501", "-501", "５01"]
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-01",
        "2026-01-05 ",
        "2026-01-05\n",
        "01/05/2026",
    ]
    edge_cases = [(game_id, 1, home) for game_id in invalid_ids] + [
        ("502", 1, home, game_date) for game_date in invalid_dates
    ]
    edge_cases += [("502", 1, home, "2026-1-5"), ("0502", 2, away)]
    edge_cases += [("503", 1, home, str(RUN_DAY)), ("503", 2, away, str(RUN_DAY))]
    edge_cases += [
        ("504", 1, home, "2026-04-22", None),
        ("504", 2, away, "2026-4-22", None),
    ]
    edge_cases += [("505", 1, home), ("505", 2, home), ("505", 3, away)]
    edge_cases += [("506", 1, home), ("506", 2, away, "2026-01-06")]
    edge_cases += [
        ("507", 1, "X vs: Y"),
        ("507", 2, away),
        ("507", 3, None),
        ("507", 4, "X VS. Y"),
    ]
    edge_cases += [("508", 1, "X vs Y"), ("508", 2, away), ("508", 1, home)]
    edge_cases += [("900", 1, home, "TBD", None, "2019-20")]
    return rows + [
        make_game_log_row(seq, *values) for seq, values in enumerate(edge_cases)
    ]


def _generate_responses(rng: random.Random, games: list[dict]) -> list[dict]:
    # Synthetic malformed bodies, covering each way that a response can be unusable.
    valid_body = body(("AAA", {"points": 1}))
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>é</html>",
        "[]",
        "7",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
    ]
    invalid_bodies += [
        "{}",
        '{"teams": []}',
        '{"teams": {}}',
        '{"teams": "AAA"}',
        '{"Teams": [{}]}',
    ]
    invalid_bodies += [
        '{"teams": [7]}',
        '{"teams": [null]}',
        body((None, {})),
        body(("AAA", {}), (7, {})),
    ]
    extra_fields = {
        "minutes": "240:00",
        "pointsBench": 31,
        "Points": 5,
        "a.b c": None,
        "season": "x",
    }

    requests = []
    for game_row in games[5:]:
        codes = [game_row["HOME_TEAM_ABBREVIATION"], game_row["AWAY_TEAM_ABBREVIATION"]]
        for family in FAMILIES:
            for _ in range(rng.choices([0, 1, 2], [1, 25, 6])[0]):
                response_codes = rng.choices(
                    [codes, codes[:1], [*codes, codes[0]]], [20, 1, 2]
                )[0]
                statistics = [
                    _generate_measures(rng, family, *NON_NUMERIC_VALUES)
                    for _ in response_codes
                ]
                statistics[0] |= extra_fields
                text = body(
                    *zip(response_codes, statistics), indent=rng.choice([None, 2])
                )
                requests.append((game_row["gameId"], text, family))
    requests += [
        (games[-1 - i % 12]["gameId"], text, "misc")
        for i, text in enumerate(invalid_bodies)
    ]
    requests += [(502, text, "track") for text in invalid_bodies]
    requests += [(502, body(("T01", None), ("T02", [1]))), (777, valid_body)]
    rng.shuffle(requests)
    rows = [make_response(2 * i, *request) for i, request in enumerate(requests)]
    return rows + rng.sample(rows, 25)
