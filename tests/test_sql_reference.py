"""Spark queries against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from remitledger.plans import advice_queries as AQ
from remitledger.plans import corpus_queries as CQ
from remitledger.plans import ledger_queries as LQ

CASES = [
    (AQ.assemble_pages, AQ.ASSEMBLE_PAGES_SQL),
    (AQ.first_page, AQ.FIRST_PAGE_SQL),
    (AQ.has_page_markers, AQ.HAS_PAGE_MARKERS_SQL),
    (LQ.ledger_run_merge, LQ.LEDGER_RUN_MERGE_SQL),
    (LQ.null_profile, LQ.NULL_PROFILE_SQL),
    (LQ.compare_runs, LQ.COMPARE_RUNS_SQL),
    (CQ.resent_advice_dedup, CQ.RESENT_ADVICE_DEDUP_SQL),
    (CQ.scan_files, CQ.SCAN_FILES_SQL),
]
TABLES = ["advice_files", "advice_pages", "model_replies", "ledger_rows", "sheet_rows", "run_log",
          "saved_structures", "heading_aliases"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, which, query, sql):
    folder = os.path.join(data_dir, which)
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=repr)
    assert got == duck(folder, sql)
