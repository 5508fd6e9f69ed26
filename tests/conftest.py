import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from cellarbook.operators import sizing
from cellarbook.session import build_session
from cellarbook.sources import filesystem
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import DataFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Tests run many plans on few rows, where the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone. This one has a half-hour offset and daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cellarbook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables as sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small tables covering edge-case values, ties, duplicates and hot keys."""
    return DataFolder(tmp_path_factory.mktemp("awkward")).add(
        **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """A data directory initialised with empty tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Disable small-table optimisations so that jobs use the same code paths as on a cluster."""
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stopping(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """A context manager factory that injects a failure just before or just after the next commit takes effect."""
    mark_committed = filesystem.create_empty_file

    @contextmanager
    def inject_failure(after_commit: bool = False) -> Iterator[None]:
        def fail_commit(spark: SparkSession, path: str) -> None:
            if after_commit:
                mark_committed(spark, path)
            raise OSError("stopped by the test")

        with monkeypatch.context() as patches, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patches.setattr(filesystem, "create_empty_file", fail_commit)
            yield

    return inject_failure
