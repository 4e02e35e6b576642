"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live in the folder named by TEST_DATA_DIR, which holds sf0.001, sf0.01,
sf0.1 and odd (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="roadlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def normalize(value):
    """Comparable form of a cell: UTC-naive times, rounded floats, tuples for lists."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.replace(fold=0)  # equal times print alike, which rows are sorted by
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_rows(rows, columns):
    """Sorted tuples of the given columns, from Spark Rows or dicts."""
    out = []
    for r in rows:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else r
        out.append(tuple(normalize(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, columns):
    a = as_rows(actual, columns)
    e = as_rows(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"\n got  {x}\n want {y}"
