"""Spark jobs against their DuckDB reference SQL, on the sf0.01 and odd tables."""

import math
import os

import duckdb
import pytest

from hamsift.plans import corpus_jobs, feedback_jobs, inbound_jobs, ingest_jobs, model_jobs, reference_sql, stream_jobs


TABLES = ("sms_labelled", "sms_inbound", "sms_reports", "sms_catalog")
JOBS = {
    n: f
    for m in (corpus_jobs, feedback_jobs, inbound_jobs, ingest_jobs, model_jobs, stream_jobs)
    for n, f in vars(m).items()
    if callable(f) and getattr(f, "__module__", None) == m.__name__
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = _canon(_duck(path, reference_sql()[name]))
    df = JOBS[name](spark, path)
    got = _canon([tuple(r) for r in df.collect()])
    assert len(got) == len(want)
    assert got == want
