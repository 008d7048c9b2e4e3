"""Shared fixtures: a local SparkSession for all tests and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from placeloom.session import create_session
from tests import worlds

CLUSTER_SETTINGS_PATTERN = (
    r"^(yarn|mapreduce|dfs|ipc|ha|ftp|fs\.(s3a|azure|ftp)|hadoop\.security)\."
)


def remove_cluster_defaults(session: SparkSession) -> None:
    """Unset cluster-only Hadoop defaults.

    Every scan and write serializes Hadoop's roughly 1,000 default settings, which takes longer than a small job itself.
    """
    hadoop_conf = session._jsc.hadoopConfiguration()
    # Load these classes up front, because loading them later would restore all the defaults.
    for class_name in ("mapred.JobConf", "mapreduce.Job", "hdfs.HdfsConfiguration"):
        session._jvm.Class.forName(f"org.apache.hadoop.{class_name}")
    session._jvm.org.apache.hadoop.fs.FileSystem.getLocal(hadoop_conf)
    for key in list(hadoop_conf.getValByRegex(CLUSTER_SETTINGS_PATTERN)):
        hadoop_conf.unset(key)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: its overhead outweighs the gain across thousands of small jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    remove_cluster_defaults(session)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def traps_dir(tmp_path_factory) -> str:
    """Return a directory of handcrafted tables in which nearly every row is an edge case."""
    return worlds.write_tables(
        tmp_path_factory.mktemp("traps"), worlds.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return worlds.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["traps_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
