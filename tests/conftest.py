"""Shared fixtures: one Spark session for the whole suite, and tables used by several test modules."""

import pytest

from kickcast.session import MAX_GROUP_ROWS_SETTING, build_session
from kickcast.sources import store
from tests import odd_tables

# The suite runs many small plans once each, so fast JIT compilation matters more than peak performance.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return the session with a fake cluster master URL. Its checkpoint directory simulates a mounted volume."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    return spark


@pytest.fixture
def limit_groups(spark):
    """Yield a setter for the large-group threshold, so that small inputs can exercise the distributed code path."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, max_rows)
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture
def index_everything(monkeypatch):
    """Index even tiny folders and split them into several files, to exercise the code path for large inputs."""
    monkeypatch.setattr(store, "MIN_INDEXED_BYTES", 0)
    monkeypatch.setattr(store, "INDEXED_FILE_ROWS", 100)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of the smallest provided tables, extended with handwritten edge-case rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
