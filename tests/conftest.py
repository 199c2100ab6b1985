"""Shared pytest fixtures for the Spark session and input data."""

import os
from contextlib import contextmanager

import pytest

from courtform.operators.series import BLOCK_ROWS_SETTING
from courtform.session import build_local_session
from courtform.sources import parquet
from courtform.sources.files import get_partition_path
from courtform.sources.store import Store
from tests.league import write_edge_case_league


@pytest.fixture(scope="session")
def spark():
    session = build_local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset with five teams over five seasons."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset with seventeen teams and enough games to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a synthetic league with every kind of data quality issue the tables can contain."""
    return write_edge_case_league(tmp_path_factory.mktemp("odd-league"))


@pytest.fixture
def odd(spark, odd_dir):
    return Store(spark, odd_dir)


@pytest.fixture
def out(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def configured(spark):
    """A context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings: dict):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture(scope="session")
def block_rows(configured):
    """A context manager that sets the row count above which series are split into blocks."""
    return lambda size: configured({BLOCK_ROWS_SETTING: size})


@pytest.fixture
def killed_in_mid_swap(spark, monkeypatch):
    """A context manager that simulates a rewrite crashing after truncating its partitions."""

    def truncate_and_fail(df, path, partition_cols):
        for values in parquet.collect_partitions(df, partition_cols):
            partition_path = get_partition_path(spark, path, partition_cols, values)
            df.drop(*partition_cols).limit(0).write.parquet(partition_path, "overwrite")
        raise InterruptedError

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(parquet, "overwrite_partitions", truncate_and_fail)
            yield

    return simulate_crash
