"""Compare a Spark result with a DuckDB result, over views of the same captured
tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from bracketeer.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same_value(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # Sums in another order may differ in the last bits, and a value
        # right at a rounding boundary may then round either way.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5 * 10.0 ** -digits)
    return a == b


def _same_row(a, b, digits: int) -> bool:
    return len(a) == len(b) and all(_same_value(x, y, digits) for x, y in zip(a, b))


def rows_of(pdf: pd.DataFrame, columns, digits: int):
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    out = [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]
    # Sorted on a coarser rounding, so two engines' last-digit differences
    # do not change the order.
    def key(r):
        coarse = tuple((x is None, str(round(x, digits - 2)) if isinstance(x, float) else str(x)) for x in r)
        return coarse, tuple((x is None, str(x)) for x in r)
    return sorted(out, key=key)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, ordered: bool = False):
    """Spark rows equal SQL rows (same columns by name), doubles compared
    after rounding to ``digits``; with ``ordered`` the order must match too."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got.astype(object).where(got.notna(), None).itertuples(index=False, name=None)]
        w = [tuple(_norm(v, digits) for v in r) for r in want.astype(object).where(want.notna(), None).itertuples(index=False, name=None)]
    else:
        g = rows_of(got, got.columns, digits)
        w = rows_of(want, want.columns, digits)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    diff = [(a, b) for a, b in zip(g, w) if not _same_row(a, b, digits)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
