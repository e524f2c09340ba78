"""Plain pandas renderings of the panel rules, used as independent expectations in tests."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

MEASURES = ["lst_celsius", "ndvi", "ndwi", "radar_vh", "rainfall_mm"]
_NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$")


def parse_number(text):
    if text is None:
        return np.nan
    t = text.strip()
    return float(t) if _NUM.match(t) else np.nan


def parse_date(text):
    if text is None or not _DATE.match(text):
        return pd.NaT
    try:
        return pd.Timestamp(text[:10]).date() if pd.to_datetime(text[:10], format="%Y-%m-%d", errors="coerce") is not pd.NaT else pd.NaT
    except ValueError:
        return pd.NaT


def masked_panel(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    df["obs_date"] = [parse_date(d) for d in df["date"]]
    for m in MEASURES:
        v = np.array([parse_number(x) for x in df[m]], dtype=float)
        bad = v == -999.0
        if m == "lst_celsius":
            bad = bad | (v < 10) | (v > 60)
        df[f"masked_{m}"] = bad
        v[bad] = np.nan
        df[m] = v
        df[f"missing_{m}"] = np.isnan(v)
    return df


def interpolate(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    df["_d"] = pd.to_datetime(df["obs_date"])
    df = df.sort_values(["source", "grid_id", "_d", "line_no"], na_position="last", kind="mergesort")
    keyed = df["grid_id"].notna()
    parts = []
    for _, g in df[keyed].groupby(["source", "grid_id"], sort=False):
        g = g.copy()
        for m in MEASURES:
            s = g[m].reset_index(drop=True)
            if s.notna().any():
                s = s.interpolate(method="linear", limit_direction="both")
            g[m] = s.values
        parts.append(g)
    parts.append(df[~keyed])
    return pd.concat(parts).drop(columns=["_d"])


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    df = interpolate(masked_panel(raw))
    for m in MEASURES:
        med = df[df["month"].notna()].groupby(["source", "month"])[m].median()
        key = list(zip(df["source"], df["month"]))
        fill = np.array([med.get(k, np.nan) if not pd.isna(k[1]) else np.nan for k in key], dtype=float)
        df[m] = df[m].where(df[m].notna(), fill)
        smed = df.groupby("source")[m].median()
        df[m] = df[m].where(df[m].notna(), df["source"].map(smed))
    return df
