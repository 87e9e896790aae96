import functools
import os
from pathlib import Path

import pytest

from signalframe import joins
from signalframe.operators import intervals
from signalframe.session import build_session
from signalframe.sources import pruning
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def result_of(spark):
    """Return a function that runs a job on an input directory and caches the Arrow result across tests."""
    return functools.cache(lambda job, input_dir: job(spark, input_dir).toArrow())


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span tasks as they do on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def as_if_large(spark, many_slices, monkeypatch):
    """Force the code paths for tables too large to broadcast or to join in a single task."""
    monkeypatch.setattr(joins, "_fits_task", lambda rows: False)
    monkeypatch.setattr(joins, "task_slots", lambda spark: 16)
    monkeypatch.setattr(intervals, "MAX_BROADCAST_SEGMENTS", 0)
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
