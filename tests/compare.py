"""Comparing a Spark result with an expected pandas table."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual, expected: pd.DataFrame, keys: list[str], columns: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same key set and, per key, the same values (floats within tolerance)."""
    got = actual.select(*columns).toPandas() if hasattr(actual, "toPandas") else actual
    key_idx = [columns.index(k) for k in keys]
    got_rows = rows_of(got, columns)
    exp_rows = rows_of(expected, columns)
    by_key_got, by_key_exp = {}, {}
    for r in got_rows:
        by_key_got.setdefault(tuple(r[i] for i in key_idx), []).append(r)
    for r in exp_rows:
        by_key_exp.setdefault(tuple(r[i] for i in key_idx), []).append(r)
    missing = set(by_key_exp) - set(by_key_got)
    extra = set(by_key_got) - set(by_key_exp)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]}, extra {sorted(extra, key=str)[:5]}"
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    for k, exp_list in by_key_exp.items():
        got_list = by_key_got[k]
        assert len(got_list) == len(exp_list), f"key {k}: {len(got_list)} rows, expected {len(exp_list)}"
        for g in got_list:
            assert any(all(close(x, y, rel, abs_tol) for x, y in zip(g, e)) for e in exp_list), (
                f"key {k}: got {g}, expected one of {exp_list}"
            )
