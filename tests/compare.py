"""Compare a Spark result with the expected result that DuckDB SQL gives on the same tables."""

import datetime
import glob
import os

import duckdb
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for col in df.columns:
        s = df[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (datetime.date, datetime.datetime))).any():
            s = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        elif s.dtype == object and s.map(lambda v: isinstance(v, bool)).any():
            s = s.astype("float64")
        out[col] = s
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.astype(str)
    order = keys.sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _sorted(_normal(got)), _sorted(_normal(expected))
    pd.testing.assert_frame_equal(g, e, check_dtype=False, check_exact=False, rtol=rtol)


def assert_matches_sql(spark_df, data_dir: str, sql: str, rtol: float = 1e-9) -> None:
    assert_same_rows(spark_df.toPandas(), duckdb_result(data_dir, sql), rtol=rtol)
