"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (2, round(float(v), 6)) for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"{ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if isinstance(x, float) and math.isnan(x) and isinstance(y, float) and math.isnan(y):
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
