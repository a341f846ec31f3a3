import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from gazet.schemas import TABLES

DAY = dt.date(2026, 1, 1)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gazet-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    from gazet.session import configure

    configure(session)
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def write_registry(spark):
    """Writes registry tables below a folder from rows that name only the columns that matter."""
    def write(folder: str, **tables: list[dict]) -> str:
        for target, table in TABLES.items():
            usual = {"bigint": 1, "int": 1, "boolean": True, "date": DAY, "string": "", "path": []}
            rows = [{c.name: usual[c.type] for c in table.columns} | row for row in tables.get(target, [])]
            spark.createDataFrame([[r[n] for n in table.names] for r in rows], table.schema).write.parquet(f"{folder}/{table.stored}.parquet")
        return folder

    return write
