"""Check reports on small synthetic datasets against hand-computed results."""

from datetime import date

import pytest

from courtform.plans.measures import measure_drift
from courtform.plans.results import head_to_head_history, venue_form
from courtform.plans.store_quality import box_score_checks
from tests.league import make_box_row, game, write_store


def day(day_of_month: int) -> date:
    return date(2026, 1, day_of_month)


def test_head_to_head_history_uses_current_home_team_perspective(spark, tmp_path):
    games = [
        game(1, date(2025, 1, 1), "A", "B", 100, 90, season="2024-25"),
        game(2, day(1), "B", "A", 104, 100),
        game(3, day(1), "A", "B", 95, 95),
        game(4, day(3), "A", "B", 100, None),
        game(5, day(6), "B", "A", None, None),
        game(6, day(7), "A", "b"),
    ]
    assert sorted(
        head_to_head_history(spark, write_store(tmp_path, games=games)).collect()
    ) == [
        (1, 0, 0, None, None, None),
        (2, 1, 0, -10, -10, 365),
        (3, 1, 1, 10, 10, 365),
        (4, 3, 1, 2, 0, 2),
        (5, 3, 1, -2, 0, 5),
        (6, 0, 0, None, None, None),
    ]


def test_venue_change_resets_streak_without_decaying_form(spark, tmp_path):
    games = [
        game(1, day(1), "A", "B", 110, 100),
        game(2, day(2), "A", "C", 100, 110),
        game(3, day(3), "B", "A", 107, 100),
        game(4, day(4), "B", "A", None, None),
        game(5, day(5), "A", "B", 100, 99),
    ]
    form_df = venue_form(spark, write_store(tmp_path, games=games)).filter("team = 'A'")
    # Before the last game, margin -10 has weight 1 and margin 10 has weight 9 / 11.
    assert sorted(form_df.drop("season", "team").collect()) == [
        (1, "home", 0, None, 1),
        (2, "home", 1, pytest.approx(10), 2),
        (3, "away", 0, None, 1),
        (5, "home", 2, pytest.approx(-1), 1),
    ]


def test_drift_equals_kolmogorov_smirnov_statistic(spark, tmp_path):
    points = [1, 2, 2, 3, None, 2, 4, float("nan")]
    games = [
        game(n, date(2024, 7, 31) if n < 5 else date(2024, 8, 1), "A", "B")
        for n in range(8)
    ]
    rows = [make_box_row(n, n, "A", points=value) for n, value in enumerate(points)]
    rows += [make_box_row(8, 0, "A", points=50), make_box_row(9, 99, "A", points=50)]
    rows[0]["steals"] = 7
    drift_df = measure_drift(
        spark, write_store(tmp_path, games=games, box_traditional=rows)
    )
    by_measure = {measure: values for measure, *values in drift_df.collect()}
    assert by_measure["points"] == [4, 2, 2, 3, 0.5]
    assert by_measure["steals"] == [1, 0, 7, None, None]
    assert by_measure["pace"] == [0, 0, None, None, None] and len(by_measure) == 83


def test_each_box_score_rule_flags_only_its_violation(spark, tmp_path):
    valid_stats = {
        "fieldGoalsMade": 40,
        "threePointersMade": 10,
        "freeThrowsMade": 10,
        "points": 100,
    }
    rows = [
        make_box_row(
            0, 1, "A", **valid_stats, plusMinusPoints=-5, reboundsTotal=float("nan")
        ),
        make_box_row(1, 1, "A", steals=-1),
        make_box_row(2, 1, "A", freeThrowsMade=9, freeThrowsAttempted=8),
        make_box_row(3, 1, "A", **valid_stats | {"freeThrowsMade": 11}),
        make_box_row(
            4, 1, "A", reboundsTotal=9, reboundsOffensive=4, reboundsDefensive=4
        ),
        make_box_row(5, 1, "A", "2024-25", **valid_stats),
        make_box_row(6, 1, "a", **valid_stats),
        make_box_row(7, 1, "B", **valid_stats),
    ]
    folder = write_store(
        tmp_path, games=[game(1, day(1), "A", "B", 100, 90)], box_traditional=rows
    )
    rules = """negative made_over_attempted points_sum rebounds_sum no_game wrong_team
        score_mismatch""".split()
    violations = box_score_checks(spark, folder).select("row_id", "rule").collect()
    assert sorted(violations) == list(enumerate(rules, 1))
