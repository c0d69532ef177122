import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import settings as hypothesis_settings

from newsloom import settings
from newsloom.session import build_session
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import read_rows, write_tables

hypothesis_settings.register_profile(
    "steady", deadline=None, derandomize=True, database=None
)
hypothesis_settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes any step that treats local times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root, tmp_path_factory) -> str:
    """Write the sample tables plus handwritten edge-case rows and return their directory."""
    tables = {
        name: read_rows(data_root / "sf0.01", name) + edge_rows
        for name, edge_rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture
def limits(spark):
    """Lower size limits for one test so that small inputs exercise the large-input code paths."""
    conf_keys = {
        "group_rows": settings.MAX_GROUP_ROWS,
        "tile_size": settings.TILE_SIZE,
        "bucket_bytes": settings.BUCKET_BYTES,
        "broadcast_bytes": settings.BROADCAST_THRESHOLD,
        "least_task_bytes": "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    }

    def set_limits(**overrides: int) -> None:
        for name, value in overrides.items():
            spark.conf.set(conf_keys[name], value)

    yield set_limits
    for key in conf_keys.values():
        spark.conf.unset(key)


@pytest.fixture
def spark_default_batches(spark):
    """Use Spark's default Arrow batch size, as in a user's session, and yield its config key."""
    ((key, value),) = settings.SMALL_BATCHES.items()
    spark.conf.unset(key)
    yield key
    spark.conf.set(key, value)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Submit ``run(name)`` for each selected test in the module that is parametrized by ``name``.

    The calls run concurrently, because scheduling overhead dominates jobs on such small tables.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda run: {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)
