"""Every query with a reference SQL implementation returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from courtform import plans
from tests.compare import assert_same_rows, run_sql


def _discover_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        plan_module = importlib.import_module(f"courtform.plans.{name}")
        for constant, sql in vars(
            importlib.import_module(f"{plan_module.__name__}_sql")
        ).items():
            query = getattr(plan_module, constant.lower(), None)
            if (
                isinstance(sql, str)
                and getattr(query, "__module__", None) == plan_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


CASES = list(_discover_queries_with_sql())


@pytest.mark.parametrize("query, sql", CASES)
def test_matches_sql_on_edge_cases_with_split_hot_key(
    spark, odd_dir, block_rows, query, sql
):
    expected = run_sql(odd_dir, sql)
    assert expected.num_rows
    with block_rows(35):
        assert_same_rows(query(spark, odd_dir), expected)
