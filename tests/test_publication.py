"""Published versions are atomic, remain readable, and reuse unchanged season partitions."""

from pathlib import Path

import pytest

from courtform.cli import main
from courtform.defaults import RUN_DAY
from courtform.jobs.ingest import refresh_games
from courtform.jobs.publishing import (
    FEATURES,
    GAMES,
    publish_features,
    read_published_spec,
)
from courtform.operators.features import FeatureSpec, build_features
from courtform.sources import files
from courtform.sources.publication import Publication, SeasonOverwrite
from tests.compare import assert_same_rows, list_data_files
from tests.league import OPEN_SEASON

SPEC = FeatureSpec(spans=[10], families=["misc"])


@pytest.fixture
def publication(spark, out):
    return Publication(spark, out.folder)


def make_overwrites(
    spark, values: dict[str, int | None], column: str = "value"
) -> dict:
    """Build an overwrite of table ``t`` with one row per season; ``None`` clears the season."""
    rows = [item for item in values.items() if item[1] is not None]
    df = spark.createDataFrame(rows, f"season string, {column} int")
    return {"t": SeasonOverwrite(df, list(values))}


def read_version_values(version) -> dict:
    return dict(version.read("t").collect())


def test_publish_writes_only_changed_seasons_and_matches_full_rebuild(
    odd, out, publication
):
    store = odd.copy_to(out.inside("store"), ["games", "box_misc"])
    first = publish_features(store, publication, SPEC)
    initial_files = set(list_data_files(f"{out.folder}/data"))
    assert publish_features(store, publication, SPEC).number == first.number == 1

    refresh_games(odd, store, RUN_DAY)
    second = publish_features(store, publication, SPEC)
    new_files = set(list_data_files(f"{out.folder}/data")) - initial_files
    assert {file.parent.name for file in new_files} == {f"season={OPEN_SEASON}"}
    assert set(first.seasons(GAMES)) - set(second.seasons(GAMES)) == {"2019-20"}
    for version, source in ((first, odd), (second, store)):
        rebuilt_df = build_features(source.boxes(SPEC.families), source.games(), SPEC)
        assert_same_rows(
            version.read(FEATURES), read_published_spec(version).unpack(rebuilt_df)
        )
        assert_same_rows(version.read(GAMES), source.games())

    main(["changes", out.folder, "--out", out.path("changes")], out.spark)
    removed_rows = (
        out.spark.read.parquet(out.path("changes")).filter("gameId = 900").collect()
    )
    assert removed_rows == [(GAMES, "2019-20", 900, None, "removed", [])]


def test_failed_write_or_commit_leaves_current_version_unchanged(
    spark, publication, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    first = publication.publish(
        publication.current(), make_overwrites(spark, {"a": 1, "b/c": 2})
    )
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS season", "int(6 DIV (3 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publication.publish(first, {"t": SeasonOverwrite(failing_df, ["a"])})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_files", fail_commit)
        publication.publish(first, make_overwrites(spark, {"a": 3}))
    assert read_version_values(publication.current()) == {"a": 1, "b/c": 2}

    second = publication.publish(
        publication.current(), make_overwrites(spark, {"a": 4})
    )
    assert (second.number, read_version_values(second)) == (2, {"a": 4, "b/c": 2})
    assert second.read("t", ["b/c", "x"]).collect() == [("b/c", 2)]


def test_publish_rejects_stale_base_version_and_partial_schema_change(
    spark, publication
):
    empty_version = publication.current()
    first = publication.publish(empty_version, make_overwrites(spark, {"a": 1, "b": 2}))
    with pytest.raises(FileExistsError):
        publication.publish(empty_version, make_overwrites(spark, {"a": 9}))
    with pytest.raises(ValueError, match="columns of t differ"):
        publication.publish(first, make_overwrites(spark, {"a": 9}, "other"))
    assert read_version_values(publication.current()) == {"a": 1, "b": 2}


def test_restores_earlier_version_and_lists_unused_folders(spark, publication):
    first = publication.publish(publication.current(), make_overwrites(spark, {"a": 1}))
    second = publication.publish(first, make_overwrites(spark, {"a": None, "b": 2}))
    assert read_version_values(second) == {"b": 2} and read_version_values(
        publication.restore(1)
    ) == {"a": 1}
    assert publication.unused(keep=2) == []
    assert [Path(folder).name[:8] for folder in publication.unused(keep=1)] == [
        "00000002"
    ]


def test_version_diff_skips_shared_season_partitions(spark, publication):
    def diff_versions(base: int, target: int) -> list[tuple]:
        base = publication.version(base)
        target = publication.version(target)
        return sorted(target.changes_since(base, "t", ["season"]).collect())

    first = publication.publish(
        publication.current(), make_overwrites(spark, {"a": 1, "b": 2, "c": 3})
    )
    assert diff_versions(0, 1) == [(season, "added", []) for season in "abc"]
    publication.publish(first, make_overwrites(spark, {"a": None, "b": 5, "d": 6}))
    # Deliberately corrupt the shared partition so that any attempt to read it fails.
    for file in list_data_files(publication.folder):
        if file.parent.name == "season=c":
            file.write_bytes(b"unreadable")

    assert diff_versions(1, 2) == [
        ("a", "removed", []),
        ("b", "changed", ["value"]),
        ("d", "added", []),
    ]
    assert diff_versions(2, 1) == [
        ("a", "added", []),
        ("b", "changed", ["value"]),
        ("d", "removed", []),
    ]
    assert diff_versions(1, publication.restore(1).number) == []
