"""Result comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["pagecount_lines", "credit_records", "statuses", "fastq_lines"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
        elif series.dtype == object:
            out[col] = series.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if v is pd.NaT:
        return (0, "")
    return (1, repr(v))


def _py(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA:
        return None
    if isinstance(v, tuple):
        return tuple(_py(x) for x in v)
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    norm = _normalise(frame)
    out = [tuple(_py(x) for x in rec) for rec in norm.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def _as_utc(frame: pd.DataFrame, zone: str) -> pd.DataFrame:
    """Spark hands timestamps to pandas as wall time in the session time
    zone; turn them into UTC so they compare as instants."""
    out = frame.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]) and getattr(out[col].dt, "tz", None) is None:
            out[col] = out[col].dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT").dt.tz_convert("UTC")
    return out


def assert_same(spark_df, folder: str, sql: str, float_tol: float = 1e-9) -> None:
    expected = duckdb_frame(folder, sql)
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    actual = _as_utc(spark_df.toPandas(), zone)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} duckdb {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=float_tol, abs_tol=float_tol), (ra, re_)
            else:
                if hasattr(va, "to_pydatetime"):
                    va = va.to_pydatetime()
                if hasattr(ve, "to_pydatetime"):
                    ve = ve.to_pydatetime()
                assert va == ve, (ra, re_)


def add_piece(df, table_folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``table_folder/<name>.parquet``, the
    way a new file lands in a folder that a file stream watches."""
    import glob
    import tempfile

    staging = tempfile.mkdtemp(prefix="piece-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "p"))
    (part,) = glob.glob(os.path.join(staging, "p", "part-*.parquet"))
    os.makedirs(table_folder, exist_ok=True)
    os.rename(part, os.path.join(table_folder, f"{name}.parquet"))
