import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortloom.session import build_session
from tests.builders import Chart
from tests.compare import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to check that results are time zone independent."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("cohortloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect(sample_dir)


@pytest.fixture
def chart(spark) -> Chart:
    return Chart(spark)


@pytest.fixture
def configure(spark):
    """Override the Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def apply_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Capture the physical plans of a job's result and of every table and file it writes."""

    def explain(job) -> str:
        plans = []
        df_class = type(SparkSession.active().range(0))
        get_writer = df_class.write.fget
        with monkeypatch.context() as patch:
            patch.setattr(
                df_class,
                "write",
                property(lambda df: plans.append(plan_of(df)) or get_writer(df)),
            )
            plans.append(plan_of(job()))
        return "\n".join(plans)

    return explain


@pytest.fixture
def bytes_read(spark):
    """Measure the number of bytes a job reads from files."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()

    def measure(job) -> int:
        bytes_before = statistics.get("file").getLong("bytesRead")
        job()
        return statistics.get("file").getLong("bytesRead") - bytes_before

    return measure
