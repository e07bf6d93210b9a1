"""Default classifiers, cross-validation, search and scoring on ``pyspark.ml``.

Feature tables stay as named double columns until the model boundary, where a
``VectorAssembler`` packs them; the key and the label never enter the
vector.  Each fit is a series of distributed jobs over a persisted feature
frame; independent fits (folds, search settings) are submitted from a small
thread pool so the cluster runs them side by side.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import boosting, metrics
from riskloom.session import scratch_path

SEED = 42
PARALLEL_FITS = 8
FOREST_ROWS = 3_000_000  # rows times trees of one part of a forest


def assemble(df: DataFrame, feature_cols: list[str], output: str = "features") -> DataFrame:
    """Pack the feature columns into one vector column, keeping every other column."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output, handleInvalid="error").transform(df)


def labelled(df: DataFrame, label: str = "TARGET") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


@dataclass(frozen=True)
class BoostingSetting:
    """One gradient-boosting configuration (the search heeds ``min_split_rows``, MLlib has no counterpart)."""
    n_trees: int = 50
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf_rows: int = 1
    min_split_rows: int | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "BoostingSetting":
        return cls(**json.loads(text))

    def learner(self) -> GBTClassifier:
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=self.n_trees,
                             maxDepth=self.max_depth, stepSize=self.learning_rate,
                             minInstancesPerNode=self.min_leaf_rows, lossType="logistic",
                             subsamplingRate=1.0, featureSubsetStrategy="all", seed=SEED)


DEFAULT_BOOSTING = BoostingSetting()


def logistic_regression(weight_total: float, weight_col: str | None = None, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression equivalent to minimising C x summed log loss + |w|^2 / 2.

    MLlib minimises the weighted mean log loss + regParam |w|^2 / 2, so
    regParam = 1 / (C x total row weight).  Inputs are not standardised.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, elasticNetParam=0.0,
                            regParam=1.0 / (c * weight_total), standardization=False, fitIntercept=True)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr


def random_forest(n_trees: int = 50, max_depth: int = 20, seed: int = SEED) -> RandomForestClassifier:
    """Bootstrapped Gini trees trying the square root of the feature count at each split."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=n_trees,
                                  maxDepth=max_depth, impurity="gini", featureSubsetStrategy="sqrt",
                                  bootstrap=True, subsamplingRate=1.0, seed=seed, cacheNodeIds=True)


def default_probability(predictions: DataFrame, output: str = "score") -> DataFrame:
    """Add the positive-class probability of a classifier's output as a double column."""
    return predictions.withColumn(output, vector_to_array(F.col("probability"))[1])


def fit_and_score(learner, fit_rows: DataFrame, scored_rows: DataFrame) -> DataFrame:
    if isinstance(learner, RandomForestClassifier):
        return forest_scores(learner, fit_rows, scored_rows)
    model = learner.fit(fit_rows)
    return default_probability(model.transform(scored_rows))


def forest_scores(forest: RandomForestClassifier, fit_rows: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """``label`` and ``score`` of rows, from a forest that is grown and asked in parts.

    Deep trees grow with the rows they are fitted on, and a fit holds all its trees in the caller's memory.  A part has
    as many trees as ``FOREST_ROWS`` allows, one at least; its votes are written down before the next part is grown.
    The score is the mean vote of all trees, as from one fit.
    """
    spark, n_trees = fit_rows.sparkSession, forest.getNumTrees()
    at_once = max(1, min(n_trees, FOREST_ROWS // max(1, fit_rows.count())))
    if at_once == n_trees:
        return default_probability(forest.fit(fit_rows).transform(scored_rows)).select("label", "score")
    folder = scratch_path(spark, "forest")
    # Rows are numbered once, so that the votes of all parts find each other.
    scored_rows.select(F.monotonically_increasing_id().alias("row"), "label", "features").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    fit_rows.select("label", "features").write.parquet(f"{folder}/fit")
    fit_rows, parts = spark.read.parquet(f"{folder}/fit"), []
    for first in range(0, n_trees, at_once):
        trees = min(at_once, n_trees - first)
        part = forest.copy({forest.numTrees: trees, forest.seed: forest.getSeed() + first})
        votes = default_probability(part.fit(fit_rows).transform(rows), "vote")
        parts.append(f"{folder}/votes-{first}")
        votes.select("row", "label", (F.col("vote") * trees).alias("votes")).write.parquet(parts[-1])
    return spark.read.parquet(*parts).groupBy("row").agg(
        F.first("label").alias("label"), (F.sum("votes") / n_trees).alias("score")).drop("row")


def cross_validated_auc(data: DataFrame, make_learner, fold_col: str = "fold", k: int = 3,
                        parallel: int = PARALLEL_FITS, prepare_fit=None) -> DataFrame:
    """(fold, fold_rows, auc): fit on the other folds, score exact AUC on each fold.

    ``prepare_fit`` may transform the training folds before fitting (class
    weights, oversampling) and never touches the scored fold.
    """
    def one(fold: int) -> DataFrame:
        train = data.where(F.col(fold_col) != fold)
        if prepare_fit is not None:
            train = prepare_fit(train)
        scored = fit_and_score(make_learner(train), train, data.where(F.col(fold_col) == fold))
        auc = metrics.roc_auc(scored, "label", "score").collect()[0]
        return fold, auc["positives"] + auc["negatives"], auc["auc"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, k))) as pool:
        rows = list(pool.map(one, range(k)))
    return data.sparkSession.createDataFrame(rows, "fold int, fold_rows long, auc double")


def boosting_grid() -> list[BoostingSetting]:
    """The search space: trees, ten rates from 0.01 to 0.2, depths and minimum rows of a leaf and of a split."""
    trees = [50, 100, 150, 200]
    rates = [float(x) for x in np.linspace(0.01, 0.2, 10)]
    depths = [2, 3, 4, 5]
    leaves = [1, 2, 4]
    splits = [2, 5, 10]
    return [BoostingSetting(*values) for values in itertools.product(trees, rates, depths, leaves, splits)]


def draw_settings(n: int = 20, seed: int = SEED) -> list[BoostingSetting]:
    """``n`` distinct grid settings in a seeded random drawing order."""
    grid = boosting_grid()
    return random.Random(seed).sample(grid, min(n, len(grid)))


@dataclass
class SearchResult:
    trials: list[tuple] = field(default_factory=list)

    @property
    def best(self) -> BoostingSetting:
        best = max(self.trials, key=lambda t: (t[2] if t[2] is not None else -1.0, -t[0]))
        return best[1]


def randomized_search(data: DataFrame, settings: list[BoostingSetting], fold_col: str = "fold", k: int = 3) -> SearchResult:
    """Mean exact fold AUC of every setting on a bounded sample; each (setting, fold) fit is one task."""
    sample = boosting.bounded_sample(data, fold=fold_col)
    options = [{name: value for name, value in asdict(s).items() if value is not None} for s in settings]
    means = {row["trial"]: row["mean_auc"] for row in boosting.search_scores(data.sparkSession, sample, options, k)
             .groupBy("trial").agg(F.avg("auc").alias("mean_auc")).collect()}
    return SearchResult([(trial, setting, means.get(trial)) for trial, setting in enumerate(settings, 1)])
