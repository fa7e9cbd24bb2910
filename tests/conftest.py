import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplens.sources.tables import RetailTables


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root) -> Path:
    """The small dirty copy of the tables (nulls, repeats, shuffled rows)."""
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip(f"{folder} missing")
    return folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("shoplens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session


@pytest.fixture
def bundle(spark):
    """Build a table bundle from small hand-written frames."""
    def make(**frames):
        return RetailTables(spark, frames=frames)
    return make
