"""Exact path-dependent tree Shapley values for MLlib boosted trees.

The fitted trees are read from the model's saved form (one small Parquet file
of nodes) and broadcast.  Attributions are then computed per Arrow batch with
NumPy in ``mapInPandas``, so the work is spread over the table's partitions.

Method (Lundberg, Erion and Lee, "Consistent individualized feature
attribution for tree ensembles", 2018): the path-dependent expectation of a
tree given a feature subset S is a sum over leaves of

    v_leaf * prod_{j in U, j in S} o_j(x) * prod_{j in U, j not in S} z_j

where U is the set of features split on along the leaf's path, o_j(x) is 1
when x satisfies every split on j along the path, and z_j is the product of
the cover fractions of those splits.  Each leaf term is a game over U alone,
so its Shapley value for i in U is

    v_leaf * (o_i - z_i) * sum_{S subset of U - i} |S|! (m - |S| - 1)! / m! *
              prod_{j in S} o_j * prod_{j in U - S - i} z_j,     m = |U|,

which is computed for a whole batch at once with the coefficients of
prod_{j != i} (z_j + o_j t).  MLlib's boosted margin is sum_t w_t f_t(x) and
its probability is sigmoid(2 x margin), so log-odds contributions carry a
factor 2 w_t.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import stats


# A leaf term is a plain tuple, so it broadcasts without this module on the executors:
# (weight = 2 x tree weight x leaf value, unique path feature indices,
#  lower bounds (x_j > lower_j), upper bounds (x_j <= upper_j), zero fractions).
LeafTerm = tuple


@dataclass
class TreeEnsemble:
    leaves: list
    base_value: float
    n_features: int


def _tree_leaves(nodes: dict, tree_weight: float, scale: float) -> tuple[list[LeafTerm], float]:
    out, expected = [], 0.0
    root = nodes[0]
    root_cover = root["cover"]

    def walk(node_id, conds):
        nonlocal expected
        node = nodes[node_id]
        if node["left"] < 0:
            feats: dict[int, list] = {}
            for f, lo, hi, frac in conds:
                e = feats.setdefault(f, [-np.inf, np.inf, 1.0])
                e[0], e[1], e[2] = max(e[0], lo), min(e[1], hi), e[2] * frac
            idx = np.array(sorted(feats), dtype=np.int64)
            weight = scale * tree_weight * node["prediction"]
            out.append((weight, idx,
                        np.array([feats[i][0] for i in idx], dtype=float),
                        np.array([feats[i][1] for i in idx], dtype=float),
                        np.array([feats[i][2] for i in idx], dtype=float)))
            expected += weight * node["cover"] / root_cover
            return
        f, thr = node["feature"], node["threshold"]
        left, right = nodes[node["left"]], nodes[node["right"]]
        walk(node["left"], conds + [(f, -np.inf, thr, left["cover"] / node["cover"])])
        walk(node["right"], conds + [(f, thr, np.inf, right["cover"] / node["cover"])])

    walk(0, [])
    return out, expected


def load_boosted_trees(spark: SparkSession, model, path: str, n_features: int,
                       margin_scale: float = 2.0) -> TreeEnsemble:
    """Save a GBT model under ``path`` and read its nodes back as leaf terms.

    The node table has one row per tree node, bounded by the model size.
    """
    model.write().overwrite().save(path)
    data = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold")
    trees: dict[int, dict] = {}
    for r in data.collect():
        thr = r["leftCategoriesOrThreshold"]
        trees.setdefault(r["treeID"], {})[r["id"]] = {
            "prediction": float(r["prediction"]), "cover": float(r["impurityStats"][0]),
            "left": int(r["leftChild"]), "right": int(r["rightChild"]),
            "feature": int(r["featureIndex"]), "threshold": float(thr[0]) if thr else 0.0}
    weights = list(model.treeWeights)
    leaves, base = [], 0.0
    for tid in sorted(trees):
        ls, e = _tree_leaves(trees[tid], weights[tid], margin_scale)
        leaves += ls
        base += e
    return TreeEnsemble(leaves, base, n_features)


def _shapley_weights(m: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])


def tree_shap(leaves: list, n_features: int, x: np.ndarray) -> np.ndarray:
    """Contributions (n x p) to the ensemble's log-odds for the rows of ``x``."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for weight, features, lower, upper, zero in leaves:
        m = len(features)
        if m == 0:
            continue
        xv = x[:, features]
        one = ((xv > lower) & (xv <= upper)).astype(float)
        w = _shapley_weights(m)
        for a in range(m):
            # Coefficients of prod_{j != a} (z_j + o_j t), one row per sample.
            coef = np.zeros((n, m))
            coef[:, 0] = 1.0
            deg = 0
            for j in range(m):
                if j == a:
                    continue
                nxt = coef * zero[j]
                nxt[:, 1:deg + 2] += coef[:, 0:deg + 1] * one[:, j:j + 1]
                coef, deg = nxt, deg + 1
            phi[:, features[a]] += weight * (one[:, a] - zero[a]) * (coef @ w)
    return phi


def predict_log_odds(ensemble: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """The ensemble's log-odds from the leaf terms (each row reaches one leaf per tree)."""
    out = np.zeros(x.shape[0])
    for weight, features, lower, upper, _ in ensemble.leaves:
        xv = x[:, features]
        inside = np.all((xv > lower) & (xv <= upper), axis=1) if len(features) else True
        out += weight * inside
    return out


def attributions(df: DataFrame, key: str, feature_cols: list[str], feature_names: list[str],
                 ensemble: TreeEnsemble) -> DataFrame:
    """(key, feature, value, contribution, base_value): one row per input row and model feature."""
    spark = df.sparkSession
    # Ship this module's kernel with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(list(ensemble.leaves))
    names = list(feature_names)
    base = float(ensemble.base_value)
    n_features = int(ensemble.n_features)

    def explain(batches):
        leaves = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi = tree_shap(leaves, n_features, x)
            n, p = x.shape
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), p),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.reshape(-1), "contribution": phi.reshape(-1),
                "base_value": np.full(n * p, base)})

    schema = f"{key} long, feature string, value double, contribution double, base_value double"
    return df.select(key, *feature_cols).mapInPandas(explain, schema)


def attribution_summary(attr: DataFrame, top: int = 20) -> DataFrame:
    """Features ranked by mean absolute contribution, with the value/contribution correlation."""
    per = attr.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
                                      stats.pearson("value", "contribution").alias("direction"))
    order = [F.col("mean_abs_contribution").desc(), F.col("feature").asc()]
    topn = per.orderBy(*order).limit(top)
    return topn.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "feature", "mean_abs_contribution", "direction")


def adverse_action_reasons(attr: DataFrame, reasons: DataFrame, key: str = "SK_ID_CURR",
                           max_reasons: int = 4) -> DataFrame:
    """Up to ``max_reasons`` distinct reason texts per applicant for features that raised risk most."""
    reasons = reasons.select("reason_code", "feature", "reason_text")
    raising = attr.where(F.col("contribution") > 0).join(reasons, "feature")
    order = [F.col("contribution").desc(), F.col("reason_code").asc()]
    first_text = Window.partitionBy(key, "reason_text").orderBy(*order)
    distinct = raising.withColumn("_t", F.row_number().over(first_text)).where(F.col("_t") == 1)
    ranked = distinct.withColumn("reason_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("reason_rank") <= max_reasons).select(
        key, F.col("reason_rank").cast("int"), "reason_code", "feature", "contribution", "reason_text")


def top_reasons(contributions: np.ndarray, texts: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each rank the rows that have a reason there and which one.

    Column j of ``contributions`` belongs to reason j, whose text has number ``texts[j]``.  Each text is given once,
    for its largest positive contribution; the first column wins a tie.
    """
    left = np.where(contributions > 0, contributions, -np.inf)
    picks = []
    for _ in range(min(count, left.shape[1])):
        best = left.argmax(axis=1)
        rows = np.flatnonzero(left[np.arange(len(left)), best] > 0)
        picks.append((rows, best[rows]))
        left[texts[None, :] == texts[best][:, None]] = -np.inf
    return picks


def decline_reasons(df: DataFrame, key: str, feature_cols: list[str], feature_names: list[str],
                    ensemble: TreeEnsemble, reasons: DataFrame, max_reasons: int = 4) -> DataFrame:
    """The rows of ``adverse_action_reasons``, chosen where the contributions are computed.

    At most ``max_reasons`` rows for each row of ``df`` leave the tasks, however many features the model has.
    """
    spark = df.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # No feature gives an applicant more than max_reasons texts, so that many for each model feature are enough.
    by_code = Window.partitionBy("feature").orderBy("reason_code", "reason_text")
    known = (reasons.where(F.col("feature").isin(list(feature_names)))
             .groupBy("feature", "reason_text").agg(F.min("reason_code").alias("reason_code"))
             .withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= max_reasons)
             .orderBy("reason_code", "feature", "reason_text").collect())
    codes, features, texts = (np.array([r[c] for r in known], dtype=object)
                              for c in ("reason_code", "feature", "reason_text"))
    columns = np.array([feature_names.index(f) for f in features], dtype=int)
    numbers = {text: i for i, text in enumerate(dict.fromkeys(texts))}
    text_numbers = np.array([numbers[t] for t in texts], dtype=int)
    shared = spark.sparkContext.broadcast(list(ensemble.leaves))
    n_features = int(ensemble.n_features)

    def explain(batches):
        for pdf in batches:
            if pdf.empty or not len(columns):
                continue
            phi = tree_shap(shared.value, n_features, pdf[feature_cols].to_numpy(dtype=float))[:, columns]
            for rank, (rows, which) in enumerate(top_reasons(phi, text_numbers, max_reasons), 1):
                yield pd.DataFrame({key: pdf[key].to_numpy()[rows], "reason_rank": rank, "reason_code": codes[which],
                                    "feature": features[which], "contribution": phi[rows, which],
                                    "reason_text": texts[which]})

    return df.select(key, *feature_cols).mapInPandas(
        explain, f"{key} long, reason_rank int, reason_code string, feature string, contribution double, reason_text string")


def reason_coverage(given: DataFrame, declined: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Audit of decline reasons: one row per reason text given to at least one applicant.

    ``given`` is the output of ``adverse_action_reasons``, ``declined`` the
    declined applicants (one row per key).  Each row carries the applicants
    given that text, their share of all declined applicants, and two totals
    repeated on every row: declined applicants and the share of them who got
    at least one reason.  The totals are two scalars, fetched as one row.
    """
    totals = declined.agg(F.count_distinct(key).alias("declined")).collect()[0]
    covered = given.agg(F.count_distinct(key).alias("covered")).collect()[0]
    n_declined, n_covered = totals["declined"], covered["covered"]
    share = (n_covered / n_declined) if n_declined else None
    # A text is given to an applicant at most once, so rows count applicants.
    per_text = given.groupBy("reason_text").agg(
        F.count(F.lit(1)).alias("applicants"), F.min("reason_code").alias("first_reason_code"),
        F.avg("reason_rank").alias("mean_rank"))
    return per_text.select(
        "reason_text", "first_reason_code", "applicants",
        F.try_divide(F.col("applicants").cast("double"), F.lit(n_declined).cast("double")).alias("share_of_declined"),
        "mean_rank", F.lit(n_declined).cast("long").alias("declined"),
        F.lit(share).cast("double").alias("covered_share"))
