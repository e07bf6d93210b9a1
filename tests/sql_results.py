"""Run a SQL statement over a table folder and compare its rows with a job's."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("application_train", "application_test", "bureau", "previous_application",
          "installments_payments", "reason_codes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9):
    assert list(got.columns) == list(expected.columns) or set(got.columns) == set(expected.columns)
    expected = expected[list(got.columns)]
    assert len(got) == len(expected), (len(got), len(expected))
    if keys:
        got = got.sort_values(keys).reset_index(drop=True)
        expected = expected.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], expected[c]
        if g.dtype.kind in "fc" or e.dtype.kind in "fc":
            gv = pd.to_numeric(g, errors="coerce").astype(float).to_numpy()
            ev = pd.to_numeric(e, errors="coerce").astype(float).to_numpy()
            assert np.allclose(gv, ev, rtol=rtol, atol=atol, equal_nan=True), c
        else:
            assert (g.astype(object).where(g.notna(), None).tolist()
                    == e.astype(object).where(e.notna(), None).tolist()), c
