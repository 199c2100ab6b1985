"""Pre-game team features: games played, rest, ratios and weighted averages.

Features are packed into two array columns, ``ratios`` and ``averages``, because Spark plans and
compiles two columns much faster than two hundred. :class:`FeatureSpec` names the array elements
and converts to and from the wide storage format, which has one column per feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtform.defaults import REGULAR_SEASON_GAMES, SPANS
from courtform.functions.columns import (
    pack_double_array,
    playoff_flag,
    unpack_array_exprs,
)
from courtform.operators.box_scores import BoxScoreTables, get_complete_box_scores
from courtform.operators.series import Series, lookback_lag
from courtform.operators.team_games import (
    GAME_ORDER,
    TEAM_SEASON_KEY,
    compute_form_as_of,
    sides,
    with_schedule_features,
)
from courtform.operators.weighted_means import WeightedMeanSpec, with_weighted_means
from courtform.schema import (
    AVERAGED_MEASURES,
    FAMILIES,
    FAMILY_BY_MEASURE,
    RATIOS,
    TEAM_GAME_KEY,
)

RATIO_MODES = ("raw", "lagged", "drop")
KEY_COLUMNS = ["season", "gameId", "teamTricode"]
COUNTER_COLUMNS = ["game_count", "time_between_games"]
SCHEDULE_COLUMNS = ["date", *COUNTER_COLUMNS, "playoff"]


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the features to build.

    The game count and averages are lagged by ``shift`` games. ``ratios`` are taken from the current
    game (``"raw"``), which leaks the target to a model, taken from the latest prior game that the
    shift allows (``"lagged"``), or omitted (``"drop"``).
    """

    spans: Sequence[int] = SPANS
    shift: int = 1
    ratios: str = "raw"
    families: Sequence[str] = FAMILIES
    regular_games: int = REGULAR_SEASON_GAMES

    def __post_init__(self):
        if self.shift < 0:
            raise ValueError(
                f"a negative shift would read later games, got {self.shift}"
            )
        if (
            not self.spans
            or min(self.spans) < 1
            or len(set(self.spans)) < len(self.spans)
        ):
            raise ValueError(f"spans must be distinct and at least 1, got {self.spans}")
        if self.ratios not in RATIO_MODES:
            raise ValueError(
                f"ratios must be one of {RATIO_MODES}, got {self.ratios!r}"
            )
        if not self.families or not set(self.families) <= set(FAMILIES):
            raise ValueError(f"families must be among {FAMILIES}, got {self.families}")

    @property
    def ratio_measures(self) -> list[str]:
        ratios = [] if self.ratios == "drop" else RATIOS
        return [
            measure for measure in ratios if FAMILY_BY_MEASURE[measure] in self.families
        ]

    @property
    def averaged_measures(self) -> list[str]:
        return [
            measure
            for measure in AVERAGED_MEASURES
            if FAMILY_BY_MEASURE[measure] in self.families
        ]

    @property
    def ratio_names(self) -> list[str]:
        prefix = "prev_" if self.ratios == "lagged" else ""
        return [prefix + measure for measure in self.ratio_measures]

    @property
    def average_names(self) -> list[str]:
        measures = self.averaged_measures
        return [
            f"running_avg_{measure}_last_{span}"
            for span in self.spans
            for measure in measures
        ]

    @property
    def names(self) -> list[str]:
        """The feature names for one side of a game, in matchup order."""
        return [*self.ratio_names, *COUNTER_COLUMNS, *self.average_names]

    @property
    def sources(self) -> list[str]:
        """The source of each feature in :attr:`names`: a box-score family or ``"schedule"``."""
        measures = [
            *self.ratio_measures,
            *COUNTER_COLUMNS,
            *self.averaged_measures * len(self.spans),
        ]
        return [FAMILY_BY_MEASURE.get(measure, "schedule") for measure in measures]

    @property
    def averaging(self) -> WeightedMeanSpec:
        return WeightedMeanSpec("averages", len(self.averaged_measures), self.spans)

    @property
    def schema(self) -> StructType:
        """The declared schema of the wide storage format."""
        dtypes = {
            "season": "string",
            "gameId": "long",
            "teamTricode": "string",
            "date": "date",
        }
        dtypes |= dict.fromkeys([*COUNTER_COLUMNS, "playoff"], "long")
        names = [
            *KEY_COLUMNS,
            *self.ratio_names,
            *SCHEDULE_COLUMNS,
            *self.average_names,
        ]
        ddl_fields = (f"{name} {dtypes.get(name, 'double')}" for name in names)
        return StructType.fromDDL(", ".join(ddl_fields))

    def averages_at(self, span: int) -> Column:
        """Return the slice of the packed ``averages`` array for the given span."""
        n_measures = len(self.averaged_measures)
        return F.slice(
            "averages", list(self.spans).index(span) * n_measures + 1, n_measures
        )

    def unpack(self, features: DataFrame) -> DataFrame:
        """Expand the packed arrays into one column per feature."""
        ratios = unpack_array_exprs("ratios", self.ratio_names)
        averages = unpack_array_exprs("averages", self.average_names)
        return features.selectExpr(*KEY_COLUMNS, *ratios, *SCHEDULE_COLUMNS, *averages)

    def pack(self, features: DataFrame) -> DataFrame:
        """Pack the wide feature columns into the ``ratios`` and ``averages`` arrays."""
        ratios = pack_double_array(self.ratio_names).alias("ratios")
        averages = pack_double_array(self.average_names).alias("averages")
        return features.select(*KEY_COLUMNS, *SCHEDULE_COLUMNS, ratios, averages)


@dataclass(frozen=True)
class FeatureSource:
    """A two-stage feature builder whose intermediate rows stay narrow."""

    boxes: BoxScoreTables
    spec: FeatureSpec

    def series(self, games: DataFrame, game_cols: Sequence[str] = ()) -> Series:
        """Build the team-game series with counters, measures and the requested ``game_cols``."""
        spec = self.spec
        boxes = {family: self.boxes[family] for family in self.spec.families}
        measures = {"ratios": spec.ratio_measures, "averages": spec.averaged_measures}
        ratio_lag = lookback_lag("ratios", max(spec.shift, 1))
        lookbacks = {"ratios": ratio_lag} if spec.ratios == "lagged" else {}
        return with_schedule_features(
            build_team_series(boxes, games, game_cols, **measures), **lookbacks
        )

    def finish(self, series: Series) -> Series:
        """Convert the output of :meth:`series` to packed feature rows, preserving extra columns."""
        averaged = with_weighted_means(series, self.spec.averaging, self.spec.shift)
        return averaged.map(lambda df: _finalize_features(df, self.spec))


def build_team_series(
    boxes: BoxScoreTables,
    games: DataFrame,
    game_cols: Sequence[str] = (),
    **arrays: Sequence[str],
) -> Series:
    """Build a series per team and season from box scores that are in every family and match a game.

    Each keyword lists the measures of one array column. ``game_cols`` are joined from ``games``.
    """
    box_scores = get_complete_box_scores(boxes, games, (), game_cols, **arrays)
    partitioned = get_complete_box_scores(
        boxes, games, TEAM_SEASON_KEY, game_cols, **arrays
    )
    return Series.of(
        box_scores, TEAM_SEASON_KEY, GAME_ORDER, next(iter(boxes.values())), partitioned
    )


def build_features(
    boxes: BoxScoreTables, games: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Build one packed feature row per team-game, computing all spans in a single pass."""
    source = FeatureSource(boxes, spec)
    return source.finish(source.series(games)).rows()


def build_schedule(boxes: BoxScoreTables, games: DataFrame) -> DataFrame:
    """Build the team-games of :func:`build_features` with counters at shift 1, reading no measures."""
    return with_schedule_features(build_team_series(boxes, games)).rows()


def build_features_as_of(
    fixtures: DataFrame, boxes: BoxScoreTables, games: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Build packed point-in-time feature rows for both teams of each game in ``fixtures``.

    Each row uses only the team's games from earlier dates, so fixtures need no box score.
    """
    if spec.ratios == "raw" or spec.shift != 1:
        raise ValueError(
            "features as of a date need shift 1, and lagged ratios or none"
        )
    boxes = {family: boxes[family] for family in spec.families}
    measures = {"ratios": spec.ratio_measures, "averages": spec.averaged_measures}
    history = get_complete_box_scores(boxes, games, **measures)
    fixture_teams = sides(fixtures).select(*TEAM_GAME_KEY, "date", "side")
    team_form = compute_form_as_of(
        history,
        fixture_teams,
        spec.averaging,
        boxes[spec.families[0]],
        latest=["ratios"],
    )
    return _finalize_features(team_form.drop("side"), spec)


def with_lagged_ratios(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace each packed row's raw ratios with those of the previous row for its team tricode."""
    series = Series.of(features, ["teamTricode"], GAME_ORDER)
    lagged = series.looking_back(ratios=lookback_lag("ratios")).rows()
    return lagged.withColumn("ratios", _ratios_or_nulls(spec))


def _finalize_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    shifted_count = F.greatest(F.col("game_count") + 1 - spec.shift, F.lit(0))
    schedule_cols = {
        "game_count": shifted_count,
        "playoff": playoff_flag(shifted_count, spec.regular_games),
    }
    return df.withColumns({"ratios": _ratios_or_nulls(spec), **schedule_cols})


def _ratios_or_nulls(spec: FeatureSpec) -> Column:
    return F.coalesce("ratios", pack_double_array(["NULL"] * len(spec.ratio_names)))
