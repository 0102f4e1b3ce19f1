"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live in the folder named by the TEST_DATA_DIR environment
variable, which holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("house_sales_raw", "house_training_raw", "view_scale")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("estatelens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="estatelens-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.{digits}g}")
    return v


def same_rows(got, expected, digits=9) -> bool:
    a = sorted((tuple(_norm(x, digits) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 9) -> None:
    """The DataFrame has the SQL's columns and, as a multiset, its rows (floats to ``digits``)."""
    rel = duck(data_dir).execute(sql)
    expected = rel.fetchall()
    assert df.columns == [d[0] for d in rel.description]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert same_rows(got, expected, digits)
