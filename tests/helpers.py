"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("subscribers", "risk_labels", "call_log", "sms_log", "web_log", "carrier_prefixes")
KEY_CANDIDATES = ("uid", "day", "feature", "call_opp_num", "opp_num", "carrier", "wa_type", "wa_name", "class", "pred",
                  "session_start", "call_start_time", "call_end_time", "uid_a", "uid_b", "level", "split", "in_out", "weekday")


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _clean(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df


def frame_differences(got: pd.DataFrame, want: pd.DataFrame, keys=None, ordered: bool = False) -> list[str]:
    """Describe how two result frames differ; empty when equal up to 1e-9."""
    got, want = _clean(got), _clean(want)
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    if not ordered:
        keys = list(keys or [c for c in KEY_CANDIDATES if c in got.columns] or got.columns)
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
        want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    problems = []
    for c in got.columns:
        x, y = got[c], want[c]
        if pd.api.types.is_numeric_dtype(x) or pd.api.types.is_numeric_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=1e-9, atol=1e-9) | (np.isnan(xv) & np.isnan(yv))
            if not ok.all():
                i = int(np.where(~ok)[0][0])
                problems.append(f"{c}: {int((~ok).sum())} rows differ, first {xv[i]} != {yv[i]}")
        else:
            same = [(p == q) or (p is None and q is None)
                    or (isinstance(p, float) and isinstance(q, float) and math.isnan(p) and math.isnan(q))
                    for p, q in zip(x, y)]
            if not all(same):
                i = same.index(False)
                problems.append(f"{c}: {len(same) - sum(same)} rows differ, first {x[i]!r} != {y[i]!r}")
    return problems
