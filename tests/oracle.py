"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("protein_links", "protein_aliases", "protein_info", "gene_list", "locus_genes",
          "score_revisions", "documents")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, base_dir: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if os.path.exists(f"{base_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    for name, body in (extra_views or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS {body}")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6) + 0.0
    return value


def normalized(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_result(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base_dir: str, extra_views: dict[str, str] | None = None):
    s_cols, s_rows = spark_result(df)
    d_cols, d_rows = duckdb_result(sql, base_dir, extra_views)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}")
