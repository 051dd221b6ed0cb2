"""Spark jobs against the reference SQL shipped with the library, run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import same_rows
from vitalspark.plans import models, preparation, profiling, validation
from vitalspark.plans.sql import reference_sql

JOB_MODULES = (preparation, profiling, models, validation)
SCALES = ("sf0.01", "odd")


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = [(name, sql) for name, sql in sorted(reference_sql().items()) if _job(name) is not None]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{folder}/{file}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = f"{data_dir}/{scale}"
    expected = _duck(folder, sql)
    result = _job(name)(spark, folder)
    same_rows([tuple(r) for r in result.collect()], expected)
