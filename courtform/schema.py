"""Column names and schemas for the feed, store and streaming tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from courtform.defaults import SPANS

# The measures of each box-score family. Names and order match the source feed.
MEASURES = {
    "advanced": """
        estimatedOffensiveRating offensiveRating estimatedDefensiveRating defensiveRating
        estimatedNetRating netRating assistPercentage assistToTurnover assistRatio
        offensiveReboundPercentage defensiveReboundPercentage reboundPercentage turnoverRatio
        effectiveFieldGoalPercentage trueShootingPercentage usagePercentage
        estimatedUsagePercentage estimatedPace pace pacePer40 possessions PIE
    """.split(),
    "traditional": """
        fieldGoalsMade fieldGoalsAttempted fieldGoalsPercentage threePointersMade
        threePointersAttempted threePointersPercentage freeThrowsMade freeThrowsAttempted
        freeThrowsPercentage reboundsOffensive reboundsDefensive reboundsTotal assists steals
        blocks turnovers foulsPersonal points plusMinusPoints
    """.split(),
    "hustle": """
        contestedShots contestedShots2pt contestedShots3pt deflections chargesDrawn screenAssists
        screenAssistPoints looseBallsRecoveredOffensive looseBallsRecoveredDefensive
        looseBallsRecoveredTotal offensiveBoxOuts defensiveBoxOuts boxOutPlayerTeamRebounds
        boxOutPlayerRebounds boxOuts
    """.split(),
    "misc": """
        pointsOffTurnovers pointsSecondChance pointsFastBreak pointsPaint oppPointsOffTurnovers
        oppPointsSecondChance oppPointsFastBreak oppPointsPaint blocksAgainst foulsDrawn
    """.split(),
    "track": """
        distance reboundChancesOffensive reboundChancesDefensive reboundChancesTotal touches
        secondaryAssists freeThrowAssists passes contestedFieldGoalsMade
        contestedFieldGoalsAttempted contestedFieldGoalPercentage uncontestedFieldGoalsMade
        uncontestedFieldGoalsAttempted uncontestedFieldGoalsPercentage defendedAtRimFieldGoalsMade
        defendedAtRimFieldGoalsAttempted defendedAtRimFieldGoalPercentage
    """.split(),
}

# Ratio measures are never averaged, because a mean of ratios differs from the ratio of totals.
RATIOS = """
    assistPercentage assistToTurnover assistRatio offensiveReboundPercentage
    defensiveReboundPercentage reboundPercentage turnoverRatio effectiveFieldGoalPercentage
    trueShootingPercentage usagePercentage estimatedUsagePercentage fieldGoalsPercentage
    threePointersPercentage freeThrowsPercentage contestedFieldGoalPercentage
    uncontestedFieldGoalsPercentage defendedAtRimFieldGoalPercentage
""".split()

FAMILIES = tuple(MEASURES)
FAMILY_BY_MEASURE = {
    measure: family for family in FAMILIES for measure in MEASURES[family]
}
ALL_MEASURES = list(FAMILY_BY_MEASURE)
AVERAGED_MEASURES = [measure for measure in ALL_MEASURES if measure not in RATIOS]

HOME_TEAM = "HOME_TEAM_ABBREVIATION"
HOME_POINTS = "HOME_TEAM_PTS"
AWAY_TEAM = "AWAY_TEAM_ABBREVIATION"
AWAY_POINTS = "AWAY_TEAM_PTS"

# Put the most selective column first, because Spark compares the leading sort column fastest.
GAME_KEY = ["gameId", "season"]
TEAM_GAME_KEY = [*GAME_KEY, "teamTricode"]
FAMILY_GAME_KEY = [*GAME_KEY, "family"]


def box_table(family: str) -> str:
    """Return the table name for a box-score family. Raise ``ValueError`` if it is unknown."""
    if family not in MEASURES:
        raise ValueError(
            f"unknown box-score family {family!r}; expected one of {FAMILIES}"
        )
    return f"box_{family}"


def _struct(**field_types) -> StructType:
    return StructType(
        [
            StructField(name, type_factory())
            for name, type_factory in field_types.items()
        ]
    )


def _double_array() -> ArrayType:
    return ArrayType(DoubleType())


SCHEMAS = {
    "teams": _struct(
        id=LongType,
        abbreviation=StringType,
        full_name=StringType,
        city=StringType,
        year_founded=IntegerType,
    ),
    "game_log": _struct(
        ingest_seq=LongType,
        season=StringType,
        season_type=StringType,
        GAME_ID=StringType,
        TEAM_ID=LongType,
        TEAM_ABBREVIATION=StringType,
        GAME_DATE=StringType,
        MATCHUP=StringType,
        PTS=LongType,
        fetched_at=TimestampType,
    ),
    "payloads": _struct(
        payload_id=LongType,
        season=StringType,
        gameId=LongType,
        family=StringType,
        home_team_id=LongType,
        attempt=IntegerType,
        fetched_at=TimestampType,
        body=StringType,
    ),
    "games": _struct(
        season=StringType,
        gameId=LongType,
        GAME_DATE=DateType,
        HOME_TEAM_ABBREVIATION=StringType,
        HOME_TEAM_PTS=LongType,
        AWAY_TEAM_ABBREVIATION=StringType,
        AWAY_TEAM_PTS=LongType,
    ),
    "quarantine": _struct(
        payload_id=LongType,
        family=StringType,
        season=StringType,
        gameId=LongType,
        attempt=IntegerType,
        fetched_at=TimestampType,
        reason=StringType,
        body=StringType,
    ),
    "response_outcomes": _struct(
        payload_id=LongType,
        family=StringType,
        season=StringType,
        gameId=LongType,
        run_no=IntegerType,
        outcome=StringType,
        n_rows=LongType,
        n_values=LongType,
    ),
    "extra_columns": _struct(
        table=StringType, field=StringType, type=StringType, column=StringType
    ),
    "feature_changes": _struct(
        gameId=LongType, season=StringType, teamTricode=StringType, change=StringType
    ),
    "assembled_box_scores": _struct(
        season=StringType,
        gameId=LongType,
        teamTricode=StringType,
        ready_at=TimestampType,
        **dict.fromkeys(FAMILIES, _double_array),
    ),
    "team_form": _struct(
        season=StringType,
        teamTricode=StringType,
        n_games=LongType,
        last_date=DateType,
        last_gameId=LongType,
        **{f"points_form_{span}": DoubleType for span in SPANS},
    ),
    "fetch_health": _struct(
        family=StringType,
        hour_start=TimestampType,
        n_responses=LongType,
        n_retries=LongType,
        n_unusable=LongType,
        n_gave_up=LongType,
        failure_share=DoubleType,
    ),
    "live_predictions": _struct(
        season=StringType,
        gameId=LongType,
        GAME_DATE=DateType,
        spread=LongType,
        predicted_spread=DoubleType,
    ),
    "upcoming_predictions": _struct(
        run_day=DateType,
        season=StringType,
        gameId=LongType,
        GAME_DATE=DateType,
        home_team=StringType,
        away_team=StringType,
        features_home=_double_array,
        features_away=_double_array,
        predicted_spread=DoubleType,
    ),
    "prediction_ledger": _struct(
        gameId=LongType,
        season=StringType,
        GAME_DATE=DateType,
        home_team=StringType,
        away_team=StringType,
        predicted_spread=DoubleType,
        status=StringType,
        spread=LongType,
        error=DoubleType,
        winner_right=BooleanType,
    ),
    # payload_id and run_no are lineage columns identifying a row's source response and load run.
    # They are null for rows written outside the load.
    **{
        box_table(family): _struct(
            row_id=LongType,
            season=StringType,
            gameId=LongType,
            teamTricode=StringType,
            **dict.fromkeys(measures, DoubleType),
            payload_id=LongType,
            run_no=IntegerType,
        )
        for family, measures in MEASURES.items()
    },
}
