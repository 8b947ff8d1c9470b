"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

from revlens.plans import analysis_jobs, customer_jobs

SOURCE_TABLES = [
    "customers", "subscriptions", "usage_events", "support_interactions", "customer_extracts",
    "usage_data", "pricing_plans", "pricing_elasticity", "competitive_pricing", "funnel_data",
    "pricing_scenarios", "product_economics",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


#: Results that statements may read like tables; hand-made rows test these themselves.
BUILT = {
    "customer_metrics": customer_jobs.customer_metrics,
    "fact_customer_ltv": analysis_jobs.fact_customer_ltv,
    "source_quality": analysis_jobs.source_quality,
    "business_rule_checks": analysis_jobs.business_rule_checks,
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        same = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert same, f"{label}: row {i} differs\n got  {a}\n want {b}"


def assert_same_as_sql(df, root, sql, scratch, label=""):
    """Compare a Spark result with a DuckDB statement inside DuckDB.

    The Spark rows are written to Parquet and the DuckDB result is
    materialised once.  Both are projected to the Spark column order with
    doubles rounded to 6 decimals; rows left over on either side after
    ``EXCEPT ALL`` are paired in sort order and must agree within 1e-5.
    """
    path = os.path.join(str(scratch), f"{label or 'result'}.parquet")
    df.write.mode("overwrite").parquet(path)
    con = duck(root)
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for name, job in BUILT.items():
        if re.search(rf"(FROM|JOIN) {name}\b", sql):
            built = os.path.join(str(scratch), f"built_{name}.parquet")
            job(df.sparkSession, root).write.mode("overwrite").parquet(built)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{built}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    cols = df.columns
    rel = con.sql("SELECT * FROM got")
    types = {c: str(t) for c, t in zip(rel.columns, rel.dtypes)}

    def proj(view):
        parts = []
        for c in cols:
            t = types.get(c, "")
            if t.startswith(("DOUBLE", "FLOAT", "DECIMAL", "BIGINT", "INTEGER", "HUGEINT")):
                parts.append(f'round(CAST("{c}" AS DOUBLE), 6) AS "{c}"')
            else:
                parts.append(f'CAST("{c}" AS VARCHAR) AS "{c}"')
        return f"SELECT {', '.join(parts)} FROM {view}"

    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.sql("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want, f"{label}: {n_got} rows, expected {n_want}"
    extra = [tuple(_norm(v) for v in r) for r in
             con.sql(f"({proj('got')}) EXCEPT ALL ({proj('want')})").limit(2000).fetchall()]
    missing = [tuple(_norm(v) for v in r) for r in
               con.sql(f"({proj('want')}) EXCEPT ALL ({proj('got')})").limit(2000).fetchall()]
    assert len(extra) == len(missing), f"{label}: differs\n got only  {extra[:3]}\n want only {missing[:3]}"
    for a, b in zip(sorted(extra, key=_key), sorted(missing, key=_key)):
        same = all(_close(x, y, rel=1e-9, abs_=1e-5) for x, y in zip(a, b))
        assert same, f"{label}: row differs\n got  {a}\n want {b}"
