"""Publish a store's games and team features together so they always stay consistent."""

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.operators.features import KEY_COLUMNS, FeatureSpec, build_features
from courtform.operators.keyed import union_by_name
from courtform.schema import GAME_KEY, TEAM_GAME_KEY
from courtform.sources.fingerprints import box_digests, changed_seasons, season_digests
from courtform.sources.publication import Publication, SeasonOverwrite, Version
from courtform.sources.store import Store

GAMES, FEATURES = "games", "team_features"
TABLE_KEYS = {GAMES: GAME_KEY, FEATURES: TEAM_GAME_KEY}


def publish_features(
    store: Store,
    publication: Publication,
    spec: FeatureSpec = FeatureSpec(),
    on_written: Callable[[str], None] | None = None,
    box_store: Store | None = None,
) -> Version:
    """Publish the store's games and features as one version, and return the current version.

    Only seasons whose games or box scores changed since the current version are recomputed and
    written. Changing ``spec`` recomputes all seasons. If nothing changed, this is a no-op.

    Box scores can be read from a separate ``box_store``, so other sets of games can share them
    without copying.
    """
    box_source = (box_store or store).only(store.seasons)
    base = publication.current()
    spec_json = json.dumps(asdict(spec))
    digests = {
        "games": season_digests(store.games()),
        "boxes": box_digests(box_source, spec.families),
    }
    if base.notes == (metadata := digests | {"spec": spec_json}):
        return base

    changed_game_seasons, changed_box_seasons = (
        changed_seasons(base.notes.get(name, {}), digests[name]) for name in digests
    )
    stale_seasons = {*changed_game_seasons, *changed_box_seasons}
    if base.notes.get("spec") != spec_json:
        stale_seasons |= {*digests["games"], *base.seasons(FEATURES)}
    games = store.only(sorted(stale_seasons)).games()
    box_source = box_source.only(sorted(stale_seasons))
    features = spec.unpack(build_features(box_source.boxes(spec.families), games, spec))
    overwrites = {
        GAMES: SeasonOverwrite(
            store.only(changed_game_seasons).games().hint("rebalance", "season"),
            changed_game_seasons,
        ),
        FEATURES: SeasonOverwrite(features, sorted(stale_seasons)),
    }
    return publication.publish(base, overwrites, metadata, on_written)


def diff_versions(old_version: Version, new_version: Version) -> DataFrame:
    """Return the row-level changes between two versions of the games and features tables.

    There is one row per ``table_name`` and key that was ``added``, ``removed`` or ``changed``.
    Changed rows list the ``columns`` that differ. ``teamTricode`` is null for games.
    """
    changes = union_by_name(
        new_version.changes_since(old_version, name, key).withColumn(
            "table_name", F.lit(name)
        )
        for name, key in TABLE_KEYS.items()
    )
    return changes.select("table_name", *KEY_COLUMNS, "change", "columns")


def read_published_spec(version: Version) -> FeatureSpec:
    """Return the feature spec that a version was published with."""
    return FeatureSpec(**json.loads(version.notes["spec"]))
