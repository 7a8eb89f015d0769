from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from millwright.operators.frames import BROADCAST_SETTING
from millwright.operators.series import MIN_CHUNK_SETTING
from millwright.queries import training
from millwright.session import build_session
from tests import plant
from tests.support import list_queries, run_queries, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A time zone with daylight saving exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on accidental Cartesian products.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # These settings reduce startup overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("samples"), training_samples=plant.make_samples()
    )


@pytest.fixture(scope="session")
def training_runs(spark: SparkSession, samples_folder: str) -> Iterator[Future]:
    """Run all training queries in the background, in a session isolated from other tests' config changes."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            run_queries, spark.newSession(), samples_folder, list_queries(training)
        )


@pytest.fixture(scope="session", autouse=True)
def start_training_early(request: pytest.FixtureRequest) -> None:
    """Run training concurrently with other tests, since its hundreds of boosting steps mostly wait on tiny jobs."""
    if any("training_runs" in test.fixturenames for test in request.session.items):
        request.getfixturevalue("training_runs")


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Force chunking for groups of only a few dozen rows, and use small Arrow batches."""
    with settings(
        spark, {MIN_CHUNK_SETTING: 4, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins for all lookup tables."""
    with settings(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def salted_joins(no_broadcasts: None, small_pieces: None) -> None:
    """Force salted joins by treating a join key with only a few dozen rows as a hot key."""
