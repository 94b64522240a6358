import os
from pathlib import Path

import pytest

from holdercheck.session import build_session
from holdercheck.sources.warehouse import Warehouse
from tests.support import write_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler or a concurrent GC.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # Results must not depend on the session time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{SHORT_JOB_JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that creates a warehouse seeded with the given rows, keyed by table name."""

    def create_warehouse(**tables):
        base_dir = tmp_path_factory.mktemp("warehouse")
        warehouse = Warehouse(spark, str(base_dir / "tables"))
        warehouse.attach(write_tables(base_dir / "start", **tables))
        return warehouse

    return create_warehouse
