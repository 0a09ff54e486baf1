"""Every job with an oracle SQL file must return exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import fleetlake.jobs
from tests.oracle import duck, rows_equal

SQL_DIR = Path(fleetlake.jobs.__file__).parent / "sql"


def _jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(fleetlake.jobs.__path__):
        mod = importlib.import_module(f"fleetlake.jobs.{info.name}")
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


JOBS = _jobs()
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOBS)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_oracle(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    df = JOBS[name](spark, tables_dir)
    rows = df.collect()
    cols, expected = duck((SQL_DIR / f"{name}.sql").read_text(), tables_dir)
    ok, why = rows_equal(rows, df.columns, expected, cols)
    assert ok, why


ZONE_SENSITIVE = [n for n in ("after_high_water", "landing_latency", "reporting_delay", "local_load_time",
                              "snapshot_gaps", "freshness_by_layer") if n in JOBS]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_zone(spark, sf001, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = JOBS[name](spark, sf001)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    cols, expected = duck((SQL_DIR / f"{name}.sql").read_text(), sf001)
    ok, why = rows_equal(rows, df.columns, expected, cols)
    assert ok, why
