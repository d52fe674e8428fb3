import math
import os
import tempfile

import pytest

from revsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="revsight-test-")
    session = build_session("local[4]", app_name="revsight-tests", shuffle_partitions=8,
                            extra={"spark.revsight.workDir": work,
                                   "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            import datetime as _dt
            if isinstance(v, _dt.datetime) and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def assert_same_rows(actual, expected, key, tol=1e-9):
    """Compare two lists of dicts keyed by ``key`` column(s) with float tolerance."""
    key = [key] if isinstance(key, str) else list(key)

    def index(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    a, e = index(actual), index(expected)
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
    for k, erow in e.items():
        arow = a[k]
        for col, ev in erow.items():
            av = _norm(arow[col])
            ev = _norm(ev)
            if isinstance(ev, float) and isinstance(av, float):
                if math.isnan(ev) and math.isnan(av):
                    continue
                assert math.isclose(av, ev, rel_tol=tol, abs_tol=tol), f"{k} {col}: {av} != {ev}"
            else:
                assert av == ev, f"{k} {col}: {av!r} != {ev!r}"


def duck_rows(root, sql, tables):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]
