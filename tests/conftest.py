import os
from pathlib import Path

import pytest

from fundspark.session import build_session
from fundspark.sources.schemas import INPUTS
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many plans on few rows, so compilation time outweighs execution time.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            # Checksums would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark):
    """Force every operator to use its large-scale code path, regardless of input size."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small route", "large route"])
def either_scale(request):
    if request.param == "large route":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUTS})
