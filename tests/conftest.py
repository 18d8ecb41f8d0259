from datetime import datetime

import pytest

from tillhouse import Warehouse, build_session

pytest.register_assert_rewrite("tests.support")

FIXED_NOW = datetime(2025, 6, 30, 23)
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "6g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), lambda: FIXED_NOW)
