"""Registry reports and the landing listing compared with the same reports stated in SQL and run
by DuckDB over the stored tables, on the small and the odd data folders."""

from __future__ import annotations

import datetime as dt
from functools import partial
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerlake.plans import registry
from ledgerlake.sources.archive import TABLES, Inputs

CASES = [
    ("latest_batch", registry.latest_batch, registry.LATEST_BATCH_SQL),
    ("batch_history", registry.batch_history, registry.BATCH_HISTORY_SQL),
    ("batch_status", registry.batch_status, registry.BATCH_STATUS_SQL),
    ("run_summary", registry.run_summary, registry.RUN_SUMMARY_SQL),
    ("expire_batches", registry.expire_batches, registry.EXPIRE_BATCHES_SQL),
    ("batch_as_of", partial(registry.batch_as_of, as_of=dt.date(2025, 9, 30)),
     registry.BATCH_AS_OF_SQL.format(as_of="2025-09-30")),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, name, job, sql):
    path = os.path.join(data_dir, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in job(Inputs(spark, path)).collect()), key=repr)
    assert got == _duck(path, sql)
