"""Tree Shapley values: additivity, brute force on tiny trees, and SMOTE properties."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import explain


@pytest.fixture(scope="module")
def tiny_model(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + rng.normal(scale=0.3, size=400)) > 0).astype(float)
    df = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "k long, a double, b double, c double, label double")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(data)
    ens = explain.load_boosted_trees(spark, model, str(tmp_path_factory.mktemp("trees")), 3)
    return data, model, ens


def test_contributions_add_up_to_model_log_odds(spark, tiny_model):
    data, model, ens = tiny_model
    attr = explain.attributions(data, "k", ["a", "b", "c"], ["a", "b", "c"], ens)
    sums = attr.groupBy("k").agg((F.sum("contribution") + F.first("base_value")).alias("s"))
    raw = model.transform(data).select("k", (2 * vector_to_array("rawPrediction")[1]).alias("logit"))
    rows = sums.join(raw, "k").collect()
    assert len(rows) == 400
    assert all(abs(r["s"] - r["logit"]) <= 1e-6 * max(1.0, abs(r["logit"])) for r in rows)


def _path_expectation(nodes, x, subset):
    def walk(i):
        n = nodes[i]
        if n["left"] < 0:
            return n["prediction"]
        if n["feature"] in subset:
            return walk(n["left"] if x[n["feature"]] <= n["threshold"] else n["right"])
        l, r = nodes[n["left"]], nodes[n["right"]]
        return (l["cover"] * walk(n["left"]) + r["cover"] * walk(n["right"])) / n["cover"]
    return walk(0)


def test_matches_brute_force_shapley_on_one_tree(spark, tiny_model, tmp_path):
    data, model, _ = tiny_model
    trees = {}
    model.write().overwrite().save(str(tmp_path / "m"))
    for r in spark.read.parquet(str(tmp_path / "m" / "data")).where("treeID = 1").select("nodeData.*").collect():
        trees[r["id"]] = {"prediction": r["prediction"], "cover": r["impurityStats"][0], "left": r["leftChild"],
                          "right": r["rightChild"], "feature": r["split"]["featureIndex"],
                          "threshold": (r["split"]["leftCategoriesOrThreshold"] or [0.0])[0]}
    leaves, _ = explain._tree_leaves(trees, 1.0, 1.0)
    x = np.array([[0.3, -1.2, 0.7], [-2.0, 0.1, 1.5]])
    phi = explain.tree_shap(leaves, 3, x)
    for row, xv in enumerate(x):
        for i in range(3):
            others = [j for j in range(3) if j != i]
            total = 0.0
            for k in range(3):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(3 - k - 1) / math.factorial(3)
                    total += w * (_path_expectation(trees, xv, set(s) | {i}) - _path_expectation(trees, xv, set(s)))
            assert phi[row, i] == pytest.approx(total, abs=1e-9)


def test_unused_feature_contributes_zero(spark, tiny_model):
    data, model, ens = tiny_model
    used = {int(f) for leaf in ens.leaves for f in leaf[1]}
    unused = [c for i, c in enumerate("abc") if i not in used]
    attr = explain.attributions(data, "k", ["a", "b", "c"], ["a", "b", "c"], ens)
    for c in unused:
        assert attr.where(F.col("feature") == c).agg(F.max(F.abs("contribution"))).collect()[0][0] == 0.0


def rows_as_dicts(rows):
    return [{"k": k, "y": y, "a": a, "b": b} for k, y, a, b in rows]


def test_reason_coverage_counts_applicants_per_text_and_overall(spark):
    # Made-up reason codes and declined applicants for the test.
    attr = spark.createDataFrame(
        [(1, "a", 0.5), (1, "b", 0.4), (1, "c", 0.3), (2, "a", -0.1), (2, "c", 0.2), (3, "c", 0.9), (3, "a", 0.9)],
        "SK_ID_CURR long, feature string, contribution double")
    reasons = spark.createDataFrame(
        [("R1", "a", "up", "low score"), ("R2", "b", "up", "low score"), ("R3", "c", "up", "high debt")],
        "reason_code string, feature string, direction string, reason_text string")
    given = explain.adverse_action_reasons(attr, reasons, "SK_ID_CURR", 4)
    got = {(r["SK_ID_CURR"], r["reason_rank"]): (r["reason_code"], r["reason_text"]) for r in given.collect()}
    assert got == {(1, 1): ("R1", "low score"), (1, 2): ("R3", "high debt"),
                   (2, 1): ("R3", "high debt"),
                   (3, 1): ("R1", "low score"), (3, 2): ("R3", "high debt")}
    declined = spark.createDataFrame([(1,), (2,), (3,), (4,)], "SK_ID_CURR long")
    rows = {r["reason_text"]: r for r in explain.reason_coverage(given, declined).collect()}
    assert rows["high debt"]["applicants"] == 3 and rows["low score"]["applicants"] == 2
    assert rows["low score"]["share_of_declined"] == pytest.approx(0.5)
    assert rows["high debt"]["first_reason_code"] == "R3" and rows["high debt"]["mean_rank"] == pytest.approx(5 / 3)
    assert all(r["declined"] == 4 and r["covered_share"] == pytest.approx(0.75) for r in rows.values())


def test_reasons_chosen_inside_the_kernel_equal_those_of_the_attribution_table(spark):
    rng = np.random.default_rng(6)
    names = [f"f{k}" for k in range(6)]
    # Made-up trees of one split each; features 4 and 5 always contribute the same.
    leaves = [leaf for k in range(6) for leaf in (
        (0.5 + min(k, 4), np.array([k]), np.array([-np.inf]), np.array([0.0]), np.array([0.5])),
        (-0.5, np.array([k]), np.array([0.0]), np.array([np.inf]), np.array([0.5])))]
    trees = explain.TreeEnsemble(leaves, 0.0, 6)
    x = rng.normal(size=(200, 6))
    x[:, 5] = x[:, 4]
    data = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)],
                                 "k long, " + ", ".join(f"{n} double" for n in names))
    # Made-up reasons: texts shared by features, several for one feature, and a repeated row.
    reasons = spark.createDataFrame(
        [("R1", "f0", "a"), ("R2", "f1", "a"), ("R3", "f2", "b"), ("R4", "f5", "c"), ("R5", "f4", "d"), ("R6", "f4", "e"),
         ("R6", "f4", "e"), ("R7", "f4", "a"), ("R8", "gone", "f")], "reason_code string, feature string, reason_text string")
    for count in (1, 2, 4):
        table = explain.adverse_action_reasons(explain.attributions(data, "k", names, names, trees), reasons, "k", count)
        chosen = explain.decline_reasons(data, "k", names, names, trees, reasons, count)
        assert sorted(chosen.collect()) == sorted(table.select(chosen.columns).collect())
