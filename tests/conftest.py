from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from effectframe import build_session
from effectframe.operators.joins import BROADCAST_CONF_KEY
from effectframe.storage.files import Location
from tests import awkward_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "2g",
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables.SCHEMAS, [])
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def depot(spark: SparkSession, tmp_path: Path) -> Callable[[str], str]:
    """Return a function that maps a path under ``tmp_path`` to a URI only the session's Hadoop config can resolve."""
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.depot.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set("fs.depot.impl.disable.cache", "true")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", tmp_path.as_uri()
    )
    return lambda path: f"depot://{mount_table}/store{path.removeprefix(str(tmp_path))}"


@pytest.fixture(params=["local", "only Spark"])
def either_storage(request: pytest.FixtureRequest) -> Callable[[str], str]:
    return str if request.param == "local" else request.getfixturevalue("depot")


@pytest.fixture
def small_broadcast_limit(settings) -> int:
    settings({BROADCAST_CONF_KEY: "10000", "spark.sql.autoBroadcastJoinThreshold": "1"})
    return 10_000


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that fails the next write whose commit marker matches a regex, leaving uncommitted files."""

    def inject_failure(pattern: str) -> None:
        original_touch = Location.touch

        def fail_once(marker: Location) -> None:
            if re.search(pattern, marker.path):
                monkeypatch.setattr(Location, "touch", original_touch)
                raise RuntimeError("stopped on purpose")
            original_touch(marker)

        monkeypatch.setattr(Location, "touch", fail_once)

    return inject_failure
