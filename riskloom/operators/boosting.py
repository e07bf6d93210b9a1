"""Histogram tree boosting for searches over many settings on one bounded sample.

A sample of a few thousand rows is too small to be worth a distributed fit.  It is binned once and sent to all
tasks, and every task trains one setting on one split of it, so a search runs as wide as it has fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MAX_BINS = 64
MAX_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class BinnedSample:
    """Rows as bin numbers (rows x features), with a 0/1 label and a fold each."""
    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray


def bin_features(values: np.ndarray, max_bins: int = MAX_BINS) -> np.ndarray:
    """Bin numbers that keep the order of each column; columns with one value are left out.

    A column with more distinct values than bins is cut at its quantiles.
    """
    columns = []
    for column in values.T:
        distinct = np.unique(column)
        if len(distinct) > max_bins:
            distinct = np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[:-1], method="lower"))
        if len(distinct) > 1:
            columns.append((np.searchsorted(distinct, column, side="right") - 1).astype(np.uint8))
    return np.stack(columns, axis=1) if columns else np.zeros((len(values), 1), np.uint8)


def bounded_sample(rows: DataFrame, features: str = "features", label: str = "label", fold: str = "fold") -> BinnedSample:
    """Bring a bounded sample to the caller and bin it; more than ``MAX_SAMPLE_ROWS`` rows are an error."""
    found = rows.select(features, label, fold).limit(MAX_SAMPLE_ROWS + 1).collect()
    if len(found) > MAX_SAMPLE_ROWS:
        raise ValueError(f"the sample has more than {MAX_SAMPLE_ROWS} rows")
    values = np.array([row[0].toArray() for row in found], np.float64).reshape(len(found), -1)
    return BinnedSample(bin_features(values), np.array([row[1] for row in found], np.float64),
                        np.array([row[2] for row in found], np.int64))


def boosted_scores(bins: np.ndarray, labels: np.ndarray, fit: np.ndarray, n_trees: int, learning_rate: float,
                   max_depth: int, min_leaf_rows: int = 1, min_split_rows: int = 2) -> np.ndarray:
    """Log-odds of all rows from trees fitted on the rows that ``fit`` marks.

    Each tree approximates the gradient of the log loss by least squares and takes one Newton step per leaf.  A node is
    split where that lowers the squared error most, if it has ``min_split_rows`` rows and leaves ``min_leaf_rows`` on
    both sides.  The trees grow level by level; all nodes of a level share one set of histograms.
    """
    n_rows, n_features = bins.shape
    share = labels[fit].mean() if fit.any() else 0.5
    scores = np.full(n_rows, np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    if not 0 < share < 1:
        return scores
    n_bins = int(bins.max()) + 1
    places = bins.astype(np.int64) + np.arange(n_features) * n_bins
    fit_places, fit_labels = places[fit], labels[fit]
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-scores[fit]))
        residual = fit_labels - chance
        node = np.zeros(n_rows, np.int64)
        for depth in range(max_depth):
            n_nodes, width = 1 << depth, n_features * n_bins
            at = (node[fit, None] * width + fit_places).ravel()
            counts = np.bincount(at, minlength=n_nodes * width).reshape(n_nodes, n_features, n_bins).cumsum(axis=2)
            sums = np.bincount(at, np.repeat(residual, n_features), n_nodes * width).reshape(counts.shape).cumsum(axis=2)
            total, total_sum = counts[:, :, -1:], sums[:, :, -1:]
            right, right_sum = total - counts, total_sum - sums
            gain = (sums ** 2 / np.maximum(counts, 1) + right_sum ** 2 / np.maximum(right, 1)
                    - total_sum ** 2 / np.maximum(total, 1))
            allowed = np.minimum(counts, right) >= min_leaf_rows
            gain = np.where(allowed & (total >= min_split_rows), gain, 0).reshape(n_nodes, width)
            best = gain.argmax(axis=1)
            feature, limit = best // n_bins, best % n_bins
            limit[gain[np.arange(n_nodes), best] <= 1e-12] = n_bins  # no split: all rows go left
            node = 2 * node + (bins[np.arange(n_rows), feature[node]] > limit[node])
        leaves = 1 << max_depth
        step = (np.bincount(node[fit], residual, leaves)
                / np.maximum(np.bincount(node[fit], chance * (1 - chance), leaves), 1e-12))
        scores += learning_rate * step[node]
    return scores


def ranking_quality(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Exact area under the ROC curve, ties counting half; None with one class alone."""
    positives = labels == 1
    n_positive, n_negative = int(positives.sum()), int((~positives).sum())
    if not n_positive or not n_negative:
        return None
    _, group, sizes = np.unique(scores, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - (sizes - 1) / 2)[group]
    return float((rank[positives].sum() - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative))


def search_scores(spark, sample: BinnedSample, settings: list[dict], k: int) -> DataFrame:
    """(``trial``, ``fold``, ``auc``) of every setting on every fold, one fit a task.

    A setting is given as the arguments of :func:`boosted_scores`; trials count from 1 in the order given.
    """
    shipped = spark.sparkContext.broadcast((sample, settings))  # a bounded sample, a byte a value

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data, options = shipped.value
        for part in parts:
            for job in part["id"]:
                trial, fold = divmod(int(job), k)
                held_out = data.folds == fold
                scores = boosted_scores(data.bins, data.labels, ~held_out, **options[trial])
                yield pd.DataFrame({"trial": [trial + 1], "fold": [fold],
                                    "auc": pd.array([ranking_quality(data.labels[held_out], scores[held_out])], "Float64")})

    jobs = len(settings) * k
    return spark.range(0, jobs, 1, max(1, jobs)).mapInPandas(run, "trial int, fold int, auc double")
