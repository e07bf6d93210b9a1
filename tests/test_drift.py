"""Population stability index against a brute-force computation."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import drift


def _brute_force(train: pd.DataFrame, scored: pd.DataFrame) -> dict:
    out = {}
    for feature, g in train.groupby("feature"):
        t = g["value"].dropna().to_numpy()
        s = scored.loc[scored["feature"] == feature, "value"].dropna().to_numpy()
        edges = np.unique(np.quantile(t, drift.DECILES))
        # Bin = number of edges strictly below the value: bins are (e_i, e_i+1].
        tb = np.bincount(np.searchsorted(edges, t, side="left"), minlength=len(edges) + 1)
        sb = np.bincount(np.searchsorted(edges, s, side="left"), minlength=len(edges) + 1)
        e = np.maximum(tb / tb.sum(), drift.SHARE_FLOOR)
        a = np.maximum(sb / max(sb.sum(), 1), drift.SHARE_FLOOR)
        out[feature] = (len(edges) + 1, float(np.sum((a - e) * np.log(a / e))))
    return out


def test_psi_matches_brute_force_with_ties_gaps_and_empty_bins(spark):
    rng = np.random.default_rng(7)
    rows_t, rows_s = [], []
    for v in rng.normal(0, 1, 400):
        rows_t.append(("shifted", float(v)))
    for v in rng.normal(1.0, 1, 300):
        rows_s.append(("shifted", float(v)))
    for v in rng.integers(0, 3, 400):  # few distinct values: merged edges
        rows_t.append(("levels", float(v)))
    for v in rng.integers(0, 2, 250):  # one training bin never reached
        rows_s.append(("levels", float(v)))
    rows_t += [("steady", float(v)) for v in rng.uniform(0, 1, 500)] + [("steady", None)] * 7
    rows_s += [("steady", float(v)) for v in rng.uniform(0, 1, 500)] + [("steady", None)] * 3
    train = pd.DataFrame(rows_t, columns=["feature", "value"])
    scored = pd.DataFrame(rows_s, columns=["feature", "value"])
    schema = "feature string, value double"
    got = {r["feature"]: r for r in drift.population_stability(
        spark.createDataFrame(rows_t, schema), spark.createDataFrame(rows_s, schema)).collect()}
    want = _brute_force(train, scored)
    assert set(got) == set(want)
    for f, (bins, psi) in want.items():
        assert got[f]["bins"] == bins and got[f]["psi"] == pytest.approx(psi, rel=1e-9, abs=1e-12)
    assert got["shifted"]["level"] == "shifted" and got["steady"]["level"] == "stable"
    assert got["steady"]["train_rows"] == 500 and got["steady"]["scored_rows"] == 500
