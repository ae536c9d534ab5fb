"""Shared fixtures: one local Spark session and DuckDB views over the stored tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import pytest

TABLES = ["accounts", "listings", "fund_profiles", "payouts", "quote_ticks", "filing_pages",
          "ledger_entries", "verdicts", "advice_notes", "metric_aliases"]


@pytest.fixture(scope="session")
def spark():
    from screenwise.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck_over(folder):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    return _duck_over(sf01)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return _duck_over(odd_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, duck_con, sql, key, rel=1e-9, abs_tol=1e-6):
    """The Spark result equals the DuckDB statement, row for row by key."""
    cols = spark_df.columns
    got = {tuple(_norm(r[k]) for k in key): r for r in spark_df.collect()}
    ref_rel = duck_con.execute(sql)
    names = [d[0] for d in ref_rel.description]
    ref = {}
    for row in ref_rel.fetchall():
        d = dict(zip(names, row))
        ref[tuple(_norm(d[k]) for k in key)] = d
    assert len(got) == spark_df.count(), "duplicate keys in the Spark result"
    assert set(got) == set(ref), (sorted(set(got) - set(ref))[:5], sorted(set(ref) - set(got))[:5])
    bad = []
    for k, row in got.items():
        for c in cols:
            if c in ref[k] and not _close(row[c], ref[k][c], rel, abs_tol):
                bad.append((k, c, row[c], ref[k][c]))
    assert not bad, bad[:10]


@pytest.fixture(autouse=True)
def own_folder(request, tmp_path):
    """Each test publishes its tables into a folder of its own."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").sparkContext.setCheckpointDir(str(tmp_path))
