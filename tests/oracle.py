"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["car_reports", "report_lines", "control_sections"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def multiset(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False))


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    columns = spark_df.columns
    got = multiset(spark_df.toPandas(), columns)
    want = multiset(duckdb_rows(data_dir, sql), columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
