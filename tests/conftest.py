import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("folio-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_dir(scale: str) -> str:
    """The folder of one scale of the shared test tables."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def dump_lines(spark, files: dict[str, str]):
    """Dump lines (source_file, line_no, text) from file name -> file text."""
    rows = []
    for name, text in files.items():
        body = text[:-1] if text.endswith("\n") else text
        if not text:
            continue
        for number, line in enumerate(body.split("\n"), start=1):
            rows.append((name, number, line))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, text string")
