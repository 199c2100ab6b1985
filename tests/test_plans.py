"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from unittest.mock import Mock

import pytest

from courtform.operators.features import FeatureSpec, build_features
from courtform.operators.keyed import join_lookup
from courtform.operators.responses import decode, filter_usable
from courtform.operators.series import total
from courtform.operators.team_games import build_result_series
from courtform.plans import results
from courtform.schema import ALL_MEASURES
from courtform.session import get_shared_dir

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_on_large_tables(configured):
    with configured(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": 5_000}):
        yield


def test_short_series_use_two_shuffles_and_one_map_in_arrow(odd):
    plan = get_executed_plan(
        build_features(odd.boxes(), odd.games(), FeatureSpec(ratios="lagged"))
    )
    plan_above_union = plan[: plan.index("Union")]
    assert (plan_above_union.count("Exchange"), plan.count("MapInArrow")) == (1, 1)
    assert re.findall(r"(\w+):double", plan) == ALL_MEASURES
    assert "partial_min_by" in plan and "SinglePartition" not in plan


def test_long_series_add_one_full_shuffle_without_rescanning_store(odd, block_rows):
    def count_plan_nodes() -> list[int]:
        plan = get_executed_plan(
            build_features(odd.boxes(), odd.games(), FeatureSpec(ratios="lagged"))
        )
        return [
            plan.count(token)
            for token in ("Exchange", "MapInArrow", "/box_", "/snapshot-")
        ]

    n_exchanges, *other_counts = count_plan_nodes()
    assert other_counts == [1, 6, 0]
    with block_rows(35):
        # One extra exchange for the blocks, plus one each for the lookback and mean summary
        # tables, which have one row per block.
        assert count_plan_nodes() == [n_exchanges + 3, 2, 6, 3]


def test_each_additional_lookback_adds_only_one_summary_scan_and_exchange(
    odd, block_rows
):
    with block_rows(35):
        series = build_result_series(odd.games())
    node_counts = []
    for _ in range(3):
        series = series.looking_back(margin=total("margin"))
        plan = get_executed_plan(series.long)
        node_counts.append((plan.count("Exchange"), plan.count("FileScan")))
    assert node_counts == [(2, 2), (3, 3), (4, 4)]


def test_season_filter_prunes_partitions(odd, out):
    plan = get_executed_plan(odd.copy_to(out, ["games"]).only(["2024-25"]).games())
    assert re.search(r"PartitionFilters: \[[^\]]*2024-25", plan)


def test_response_body_is_parsed_once(odd):
    assert (
        get_executed_plan(filter_usable(decode(odd.read("payloads")))).count(
            "parseJson"
        )
        == 1
    )


def test_weekly_form_leaders_applies_top_ten_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(results.weekly_form_leaders(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_lookup_uses_skew_join_against_unmaterialized_aggregate(
    spark, configured, how
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "hash(id) AS x"
    )
    lookup = df.filter("key < 30000").groupBy("key").count()
    with configured(LOW_SKEW_THRESHOLD_CONF):
        totals = join_lookup(df, lookup, ["key"], how).groupBy("key").sum("x")
        totals.collect()
    assert "skew=true" in get_executed_plan(totals)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
