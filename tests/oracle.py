"""Compare a Spark job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for col in out.columns:
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    """Same columns, same keys (each once), equal values; floats within ``rel``, NaN equals NaN."""
    actual, expected = _normalize(actual), _normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert not actual.duplicated(keys).any(), "job returned a key twice"
    assert not expected.duplicated(keys).any(), "reference returned a key twice"
    a = actual.set_index(keys).sort_index()
    e = expected.set_index(keys).sort_index()
    missing = e.index.difference(a.index)
    extra = a.index.difference(e.index)
    assert len(missing) == 0 and len(extra) == 0, (
        f"{len(missing)} keys missing, e.g. {list(missing[:3])}; {len(extra)} extra, e.g. {list(extra[:3])}")
    a = a.loc[e.index]
    for col in e.columns:
        av, ev = a[col], e[col]
        if pd.api.types.is_float_dtype(ev) or pd.api.types.is_float_dtype(av):
            x, y = av.astype(float).to_numpy(), ev.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rel, atol=1e-9, equal_nan=True)
            bad = np.flatnonzero(~ok)
            assert bad.size == 0, f"{col}: {bad.size} values differ, e.g. {x[bad[:3]]} vs {y[bad[:3]]} at {list(e.index[bad[:3]])}"
        else:
            same = (av.isna() & ev.isna()) | (av.astype(object) == ev.astype(object))
            bad = np.flatnonzero(~same.to_numpy())
            assert bad.size == 0, (f"{col}: {bad.size} values differ, e.g. {list(av.iloc[bad[:3]])} "
                                   f"vs {list(ev.iloc[bad[:3]])} at {list(e.index[bad[:3]])}")
