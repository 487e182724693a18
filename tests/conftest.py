"""Shared fixtures. TEST_DATA_DIR is the root directory of the datasets; TEST_SCALE overrides the scale factor."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowmint import build_session, read_catalog
from tests import odd_tables
from tests.brute_force import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so use one whose transitions skipped a midnight and a whole day.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("rowmint-tests", "local[4,2]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def catalog(spark, data_dir):
    return read_catalog(spark, data_dir)


@pytest.fixture(scope="session")
def stored(data_dir):
    """The stored tables, used to compute expected query results in plain Python."""
    return Tables(data_dir)


@pytest.fixture(scope="session")
def odd(data_dir, tmp_path_factory):
    """Small handwritten edge-case tables, plus the stored pack tables."""
    return Tables(odd_tables.write(tmp_path_factory.mktemp("odd"), Path(data_dir)))


@pytest.fixture(scope="session")
def empty(odd, tmp_path_factory):
    """A dataset in which every table except the pack tables is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd.folder).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in odd_tables.PACK_TABLES else table.slice(0, 0),
            output_dir / path.name,
        )
    return Tables(str(output_dir))


@pytest.fixture(params=["stored", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)
