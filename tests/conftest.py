"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.samples import write_edge_case_datasets, write_datasets
from tillstream.session import build_session

# Tests run many tiny jobs, for which the optimising JIT compiler never pays off.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional UTC offset and DST to expose time zone dependencies."""
    session = build_session(
        "tillstream-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            # Fail on codegen compile errors instead of silently using slower interpreted execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the generated datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the generated, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def mounted_root(spark, tmp_path_factory, tmp_path):
    """Yield a root path without a URI scheme that the default file system maps to `tmp_path`."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    base_dir = tmp_path_factory.getbasetemp()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./sharedfs", base_dir.as_uri())
    hadoop_conf.set("fs.viewfs.mounttable.cluster.linkFallback", "file:///")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    yield f"/sharedfs/{tmp_path.relative_to(base_dir)}"
    hadoop_conf.set("fs.defaultFS", original_fs)
