"""Model training, selection, tuning, scoring and audit jobs.

All jobs share one preparation: the feature tables are fitted on the training
applications only and saved for the next job, the training features are assembled into vectors once,
checkpointed to the shared folder (so iterative fits survive executor loss
without recomputing the preparation) and persisted.  The key never enters a
model; the label is carried as ``label``.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import history as hist
from riskloom.operators import metrics
from riskloom.operators import models as mdl
from riskloom.operators import sampling
from riskloom.operators.prepare import FeaturePreparation
from riskloom.plans import preparation_jobs as pj
from riskloom.session import scratch_path, shared_dir
from riskloom.sources import sinks
from riskloom.sources.tables import HISTORY_TABLES, read_table
from riskloom.streaming import scoring

KEY, LABEL = "SK_ID_CURR", "TARGET"
SEED = 42
HOLDOUT_SHARE = 0.2
FOLDS = 3
SUBSAMPLE_SIZE = 5000
SEARCH_TRIALS = 20
DECISION_THRESHOLDS = [0.10, 0.15, 0.20, 0.50]
APPROVAL_THRESHOLD = 0.15
REVIEW_RANGE = (0.10, 0.20)
INCOME_CUTS = [0, 10, 20, 30]
OFFER_PERCENTS = list(range(90, 0, -10))
FIT_PERCENTS = [10, 25, 50, 100]
AUDIT_ATTRIBUTES = ["CODE_GENDER", "NAME_EDUCATION_TYPE"]


class ModelInputs:
    """Saved feature tables as persisted training (and test) frames, with their fitted preparation.

    ``features_dir`` is a folder written by ``write_feature_tables``; without it, the tables saved for these raw tables
    are taken, or built if there are none.  ``inputs`` takes the result of ``preparation_inputs`` to prepare from.
    """

    def __init__(self, spark: SparkSession, data_dir: str, with_test: bool = False, inputs: tuple | None = None,
                 features_dir: str | None = None):
        shared_dir(spark)
        if inputs is not None:
            self.preparation, train, test = pj.prepared_tables(spark, data_dir, inputs)
        else:
            folder = features_dir or pj.saved_feature_tables(spark, data_dir)
            self.preparation = FeaturePreparation.from_json(sinks.read_text(os.path.join(folder, "preparation.json")))
            train = sinks.read_parquet(spark, os.path.join(folder, "train_features")).join(
                sinks.read_labels(spark, os.path.join(folder, "labels")), KEY)
            test = sinks.read_parquet(spark, os.path.join(folder, "test_features"))
        self.feature_cols = self.preparation.column_names
        train = mdl.assemble(mdl.labelled(train), self.feature_cols)
        self.train = train.select(KEY, LABEL, "label", "features", *self.feature_cols).checkpoint(eager=True)
        self.train.persist(StorageLevel.MEMORY_AND_DISK)
        self.test = None
        if with_test:
            test = mdl.assemble(test, self.feature_cols)
            self.test = test.select(KEY, "features", *self.feature_cols).checkpoint(eager=True)

    def split(self) -> DataFrame:
        return sampling.stratified_split(self.train, LABEL, KEY, HOLDOUT_SHARE, SEED)

    def folds(self, data: DataFrame | None = None) -> DataFrame:
        return sampling.stratified_folds(self.train if data is None else data, LABEL, KEY, FOLDS, SEED)


def _holdout_report(fit: DataFrame, holdout: DataFrame, learner) -> DataFrame:
    scored = mdl.fit_and_score(learner, fit, holdout).withColumn(
        "prediction", (F.col("score") >= 0.5).cast("double"))
    auc = metrics.roc_auc(scored, "label", "score").collect()[0]["auc"]
    acc = metrics.accuracy(scored, "label", "prediction")
    return acc.select(F.col("rows").alias("holdout_rows"), "accuracy", F.lit(auc).cast("double").alias("auc"))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain L2 logistic regression fitted on 80% of train, scored on the 20% holdout."""
    split = ModelInputs(spark, data_dir).split()
    fit, holdout = split.where(F.col("part") == "fit"), split.where(F.col("part") == "holdout")
    return _holdout_report(fit, holdout, mdl.logistic_regression(float(fit.count())))


def balanced_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with class-balancing row weights, scored on the holdout."""
    split = ModelInputs(spark, data_dir).split()
    fit = sampling.with_class_weights(split.where(F.col("part") == "fit"), LABEL)
    holdout = split.where(F.col("part") == "holdout")
    total = fit.agg(F.sum("weight")).collect()[0][0]
    return _holdout_report(fit, holdout, mdl.logistic_regression(float(total), "weight"))


def _cv(inputs: ModelInputs, make_learner, prepare_fit=None) -> DataFrame:
    return mdl.cross_validated_auc(inputs.folds(), make_learner, "fold", FOLDS, prepare_fit=prepare_fit)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold stratified cross-validation of a 50-tree random forest."""
    return _cv(ModelInputs(spark, data_dir), lambda train: mdl.random_forest())


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold stratified cross-validation of 50 boosted depth-3 trees."""
    return _cv(ModelInputs(spark, data_dir), lambda train: mdl.DEFAULT_BOOSTING.learner())


def leak_free_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold AUCs of the boosting model with all preparation learned from the other folds only.

    ``optimism`` is what a preparation learned from all training rows adds to the AUC of the fold.
    """
    train, test, rollups = inputs = pj.preparation_inputs(spark, data_dir)
    folds = sampling.stratified_folds(train, LABEL, KEY, FOLDS, SEED).checkpoint()

    def one(fold: int) -> tuple:
        others, held_out = (folds.where(part).drop("fold") for part in (F.col("fold") != fold, F.col("fold") == fold))
        preparation = pj.fit_preparation(others, rollups)
        fit, scored = (mdl.assemble(mdl.labelled(preparation.transform(rows, rollups)), preparation.column_names)
                       .select("label", "features").checkpoint() for rows in (others, held_out))
        auc = metrics.roc_auc(mdl.fit_and_score(mdl.DEFAULT_BOOSTING.learner(), fit, scored)).first()
        return fold, auc["positives"] + auc["negatives"], auc["auc"]

    with ThreadPoolExecutor(max_workers=FOLDS) as pool:
        own = spark.createDataFrame(list(pool.map(one, range(FOLDS))), "fold int, fold_rows long, auc double")
    shared = _cv(ModelInputs(spark, data_dir, inputs=inputs), lambda rows: mdl.DEFAULT_BOOSTING.learner())
    return own.join(shared.select("fold", F.col("auc").alias("shared_auc")), "fold").withColumn(
        "optimism", F.col("shared_auc") - F.col("auc"))


def history_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the history tables add to the AUC, with medians or zeros for applicants without history."""
    sources = pj.preparation_inputs(spark, data_dir)
    inputs = ModelInputs(spark, data_dir, inputs=sources)
    names = dict(zip(inputs.preparation.feature_names, inputs.preparation.column_names))
    history = [names[c] for c in hist.HISTORY_FEATURES]
    application = [c for c in inputs.feature_cols if c not in history]
    folds = inputs.folds().drop("features")
    feature_sets = {
        "application_only": (folds, application),
        "history_median": (folds, inputs.feature_cols),
        "history_zero": (hist.zero_without_history(folds, sources[2], names), inputs.feature_cols),
    }
    rows = []
    for name, (data, columns) in feature_sets.items():
        data = mdl.assemble(data, columns).select("label", "features", "fold").checkpoint()
        cv = mdl.cross_validated_auc(data, lambda train: mdl.DEFAULT_BOOSTING.learner(), "fold", FOLDS)
        rows.append((name, *cv.agg(F.avg("auc"), F.stddev_pop("auc")).first()))
    base = rows[0][1]
    return spark.createDataFrame(rows, "feature_set string, mean_auc double, std_auc double").withColumn(
        "gain", F.col("mean_auc") - F.lit(base))


def _weighted(train: DataFrame) -> DataFrame:
    return sampling.with_class_weights(train, LABEL)


def model_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of fold AUCs for four classifiers on the same folds."""
    inputs = ModelInputs(spark, data_dir)
    # The models read the vectors alone.
    folds = inputs.folds().select(LABEL, "label", "features", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    candidates = {
        "logistic_regression": (lambda t: mdl.logistic_regression(float(t.count())), None),
        "balanced_logistic_regression": (
            lambda t: mdl.logistic_regression(float(t.agg(F.sum("weight")).collect()[0][0]), "weight"),
            _weighted),
        "random_forest": (lambda t: mdl.random_forest(), None),
        "gradient_boosting": (lambda t: mdl.DEFAULT_BOOSTING.learner(), None),
    }
    parts = []
    for name, (make, prepare_fit) in candidates.items():
        cv = mdl.cross_validated_auc(folds, make, "fold", FOLDS, prepare_fit=prepare_fit)
        parts.append(cv.withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("model").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"),
                                    F.count("auc").cast("int").alias("folds"))


def search_boosting(inputs: ModelInputs) -> mdl.SearchResult:
    """Twenty seeded grid settings scored by mean 3-fold AUC on a stratified 5,000-row subsample.

    The subsample has a fixed maximum size, so every task holds all of it and trains one setting on one fold.
    """
    sub = sampling.stratified_subsample(inputs.train, LABEL, KEY, SUBSAMPLE_SIZE, SEED)
    folds = sampling.stratified_folds(sub, LABEL, KEY, FOLDS, SEED)
    return mdl.randomized_search(folds, mdl.draw_settings(SEARCH_TRIALS, SEED), "fold", FOLDS)


BEST_SETTING_FILE = "best_setting.json"


def save_best_setting(setting: mdl.BoostingSetting, out_dir: str) -> str:
    """Write the chosen setting as ``best_setting.json`` under ``out_dir``; returns the file path."""
    path = os.path.join(out_dir, BEST_SETTING_FILE)
    sinks.write_text(path, setting.to_json())
    return path


def load_best_setting(out_dir: str) -> mdl.BoostingSetting:
    """The setting saved by ``hyperparameter_search(..., out_dir=...)``, to pass to the tuned jobs."""
    return mdl.BoostingSetting.from_json(sinks.read_text(os.path.join(out_dir, BEST_SETTING_FILE)))


def hyperparameter_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The twenty tried boosting settings with their mean fold AUC; the best one flagged.

    With ``out_dir`` the best setting is also saved there, so the tuned jobs
    (holdout check, audits, explanations, export) can be given it with
    ``load_best_setting``; without a supplied setting they use 50 trees of
    depth 3 at rate 0.1.
    """
    result = search_boosting(ModelInputs(spark, data_dir))
    if out_dir is not None:
        save_best_setting(result.best, out_dir)
    best_trial = max(result.trials, key=lambda t: (t[2] if t[2] is not None else -1.0, -t[0]))[0]
    rows = [(t, s.n_trees, s.learning_rate, s.max_depth, s.min_leaf_rows, s.min_split_rows, auc, t == best_trial)
            for t, s, auc in result.trials]
    return spark.createDataFrame(rows, "trial int, n_trees int, learning_rate double, max_depth int, "
                                       "min_leaf_rows int, min_split_rows int, mean_auc double, best boolean")


class HoldoutModel:
    """The tuned boosting model fitted on the 80% part and its holdout probabilities."""

    def __init__(self, spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None):
        self.inputs = ModelInputs(spark, data_dir)
        self.setting = setting or mdl.DEFAULT_BOOSTING
        self.split = split = self.inputs.split().persist(StorageLevel.MEMORY_AND_DISK)
        self.model = self.setting.learner().fit(split.where(F.col("part") == "fit"))
        self.holdout = mdl.default_probability(
            self.model.transform(split.where(F.col("part") == "holdout"))).persist(StorageLevel.MEMORY_AND_DISK)

    def without(self, raw_columns: list[str]) -> DataFrame:
        """Holdout probabilities of the same model fitted without anything made from ``raw_columns``."""
        left_out = self.inputs.preparation.columns_made_from(raw_columns)
        columns = [c for c in self.inputs.feature_cols if c not in left_out]
        rows = mdl.assemble(self.split.drop("features"), columns)
        return mdl.fit_and_score(self.setting.learner(), rows.where(F.col("part") == "fit"),
                                 rows.where(F.col("part") == "holdout"))


def tuned_model_holdout(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Exact holdout AUC of the tuned boosting setting fitted on the 80% part."""
    h = HoldoutModel(spark, data_dir, setting)
    return metrics.roc_auc(h.holdout, "label", "score").select(
        (F.col("positives") + F.col("negatives")).alias("holdout_rows"), "auc")


def model_decision_audit(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Confusion counts, precision, recall and approval rate of holdout decisions per cut-off."""
    h = HoldoutModel(spark, data_dir, setting)
    sweep = metrics.threshold_sweep(h.holdout, DECISION_THRESHOLDS, "label", "score")
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return sweep.withColumn("approval_rate", (F.col("fn") + F.col("tn")) / rows)


def model_approval_audit(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Holdout approval rates at cut-off 0.15 by raw gender and education, with the gap to the best group."""
    h = HoldoutModel(spark, data_dir, setting)
    raw = read_table(spark, data_dir, "application_train").select(KEY, *AUDIT_ATTRIBUTES)
    scored = h.holdout.select(KEY, "score").join(raw, KEY, "left")
    rates = metrics.approval_rate_by_group(scored, AUDIT_ATTRIBUTES, APPROVAL_THRESHOLD)
    gaps = metrics.approval_disparity(rates).select("attribute", "group_value", "gap")
    return rates.join(gaps, ["attribute", "group_value"]).select(
        "attribute", "group_value", "applicants", "approval_rate", "gap")


def attribute_exclusion_audit(spark: SparkSession, data_dir: str,
                              setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Holdout decisions at cut-off 0.15 by group, with and without gender and education as inputs."""
    h = HoldoutModel(spark, data_dir, setting)
    scores = {"full": h.holdout, "excluded": h.without(AUDIT_ATTRIBUTES)}
    full, excluded = (rows.select(KEY, "label", "score", F.lit(name).alias("model")) for name, rows in scores.items())
    raw = read_table(spark, data_dir, "application_train").select(KEY, *AUDIT_ATTRIBUTES)
    return metrics.decisions_by_group(full.unionByName(excluded).join(raw, KEY, "left"), "model",
                                      AUDIT_ATTRIBUTES, APPROVAL_THRESHOLD)


def risk_band_calibration(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Predicted and observed default rates of the holdout in ten bands, riskiest first."""
    return metrics.risk_bands(HoldoutModel(spark, data_dir, setting).holdout, KEY)


def fit_default_model(inputs: ModelInputs, setting: mdl.BoostingSetting | None = None):
    return (setting or mdl.DEFAULT_BOOSTING).learner().fit(inputs.train)


def export_scores(spark: SparkSession, data_dir: str, out_dir: str,
                  setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Fit on every training row, save model and preparation, write the test scores as CSV.

    Writes ``model/`` (an MLlib model), ``preparation.json`` (fitted
    preparation, whose ``column_names`` are the model's feature list in
    vector order) and ``scores/`` (CSV with header SK_ID_CURR,TARGET).
    Returns the scores read back from the CSV.
    """
    inputs = ModelInputs(spark, data_dir, with_test=True)
    model = fit_default_model(inputs, setting)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    sinks.write_text(os.path.join(out_dir, "preparation.json"), inputs.preparation.to_json())
    scores = mdl.default_probability(model.transform(inputs.test)).select(KEY, F.col("score").alias(LABEL))
    sinks.write_scores(scores, os.path.join(out_dir, "scores"))
    return sinks.read_scores(spark, os.path.join(out_dir, "scores"))


def default_model_scoring_export(spark: SparkSession, data_dir: str,
                                 setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Probability of default for every test applicant from the boosting model fitted on all of train."""
    return export_scores(spark, data_dir, scratch_path(spark, "scoring-export"), setting)


class ExportedModel:
    """An exported default model with its fitted preparation, to score and explain without refitting.

    Without a ``model_dir`` written by ``export_scores``, the model is exported to a new folder first.
    """

    def __init__(self, spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 setting: mdl.BoostingSetting | None = None):
        if model_dir is None:
            model_dir = scratch_path(spark, "scoring-export")
            export_scores(spark, data_dir, model_dir, setting)
        self.preparation, self.model = scoring.load_scoring_model(model_dir)
        self.rollups = hist.history_rollups(*(read_table(spark, data_dir, name) for name in HISTORY_TABLES))

    def score(self, applications: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Features and ``score``, the probability of default, of raw application rows."""
        wide = self.preparation.transform(applications, self.rollups, keep=keep)
        return mdl.default_probability(self.model.transform(mdl.assemble(wide, self.preparation.column_names)))


# ---------------------------------------------------------------- explanations

SAMPLE_SIZE = 1000
REASONS_PER_APPLICANT = 4


def _ensemble(spark, model, n_features):
    from riskloom.operators import explain
    return explain.load_boosted_trees(spark, model, scratch_path(spark, "boosted-trees"), n_features)


def _holdout_attributions(spark: SparkSession, data_dir: str, setting=None) -> DataFrame:
    from riskloom.operators import explain
    h = HoldoutModel(spark, data_dir, setting)
    sample = sampling.sample_rows(h.holdout, KEY, SAMPLE_SIZE, SEED)
    ens = _ensemble(spark, h.model, len(h.inputs.feature_cols))
    return explain.attributions(sample, KEY, h.inputs.feature_cols, h.inputs.preparation.feature_names, ens)


def feature_attributions(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Exact tree Shapley contributions to the log-odds for 1,000 sampled holdout applicants."""
    return _holdout_attributions(spark, data_dir, setting)


def attribution_summary(spark: SparkSession, data_dir: str, setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """The 20 features with the largest mean absolute contribution and their direction."""
    from riskloom.operators import explain
    attr = _holdout_attributions(spark, data_dir, setting).persist(StorageLevel.MEMORY_AND_DISK)
    return explain.attribution_summary(attr, 20)


def _scores_and_reasons(spark: SparkSession, data_dir: str, model_dir: str | None,
                        setting: mdl.BoostingSetting | None) -> tuple[DataFrame, DataFrame]:
    """Scored test applicants and the reasons of those declined, both from one exported model."""
    from riskloom.operators import explain
    exported = ExportedModel(spark, data_dir, model_dir, setting)
    columns = exported.preparation.column_names
    scored = exported.score(read_table(spark, data_dir, "application_test")).select(
        KEY, "features", "score", *columns).checkpoint(eager=True)
    trees = _ensemble(spark, exported.model, len(columns))
    reasons = explain.decline_reasons(
        scored.where(F.col("score") >= APPROVAL_THRESHOLD), KEY, columns, exported.preparation.feature_names, trees,
        read_table(spark, data_dir, "reason_codes"), REASONS_PER_APPLICANT)
    return scored.select(KEY, "score"), reasons


def adverse_action_reasons(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """Readable decline reasons for test applicants scored at or above 0.15 by the exported model."""
    return _scores_and_reasons(spark, data_dir, model_dir, setting)[1]


def lending_decision_run(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """One decision record per test applicant, with reasons for declines and a mark for human review.

    Writes ``decisions`` and ``review``, the applicants whose probability lies between the lowest and the
    highest cut-off considered, as Parquet and returns the decisions.
    """
    out_dir = out_dir or scratch_path(spark, "decisions")
    scored, reasons = _scores_and_reasons(spark, data_dir, model_dir, None)
    texts = reasons.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct("reason_rank", "reason_text")))["reason_text"].alias("reasons"))
    low, high = REVIEW_RANGE
    decisions = scored.join(texts, KEY, "left").select(
        KEY, F.col("score").alias("probability"),
        F.when(F.col("score") >= APPROVAL_THRESHOLD, "decline").otherwise("approve").alias("decision"),
        ((F.col("score") >= low) & (F.col("score") < high)).alias("needs_review"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))
    sinks.write_parquet(decisions, os.path.join(out_dir, "decisions"))
    written = sinks.read_parquet(spark, os.path.join(out_dir, "decisions"))
    sinks.write_parquet(written.where("needs_review"), os.path.join(out_dir, "review"))
    return written


def smaller_loan_offers(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """For each declined new applicant, the largest loan below the requested one that the exported model approves.

    Credit and annuity are lowered together in steps of a tenth; the offer is null where none is approved.
    """
    exported = ExportedModel(spark, data_dir, model_dir)
    applications = read_table(spark, data_dir, "application_test")
    declined = (exported.score(applications).where(F.col("score") >= APPROVAL_THRESHOLD)
                .select(KEY, F.col("score").alias("requested_risk")).checkpoint())
    percent = F.col("offer_percent")
    smaller = (applications.join(declined, KEY).withColumn("requested_amount", F.col("AMT_CREDIT"))
               .withColumn("offer_percent", F.explode(F.array(*map(F.lit, OFFER_PERCENTS))))
               .withColumns({c: F.col(c) * percent / 100 for c in ("AMT_CREDIT", "AMT_ANNUITY")}))
    scored = exported.score(smaller, keep=("offer_percent", "requested_amount", "requested_risk"))
    offered = (F.col("score") < APPROVAL_THRESHOLD) & F.isnotnull("requested_amount")
    best = scored.groupBy(KEY, "requested_amount", "requested_risk").agg(
        F.max(F.when(offered, F.struct("offer_percent", "score"))).alias("offer"))
    return best.select(KEY, "requested_amount", F.col("requested_risk").alias("probability"), F.col("offer.offer_percent").cast("int").alias("offer_percent"),
                       (F.col("requested_amount") * F.col("offer.offer_percent") / 100).alias("offer_amount"),
                       F.col("offer.score").alias("offer_probability"))


def training_size_curve(spark: SparkSession, data_dir: str, features_dir: str | None = None) -> DataFrame:
    """AUC of the default model fitted on growing random subsets of the training part, each holding the one before."""
    split = ModelInputs(spark, data_dir, features_dir=features_dir).split()
    fit, holdout = (split.where(F.col("part") == part) for part in ("fit", "holdout"))
    sizes = sampling.class_sizes(fit, LABEL)
    ranked = sampling.class_ranks(fit.select(KEY, LABEL, "label", "features"), LABEL, KEY, SEED, sizes).checkpoint()

    def one(percent: int) -> tuple:
        taken = F.lit(False)
        for value, rows in sizes.items():
            taken = taken | ((F.col(LABEL) == value) & (F.col("_rank") < -(-rows * percent // 100)))
        subset = ranked.where(taken)
        model = mdl.DEFAULT_BOOSTING.learner().fit(subset)
        aucs = [metrics.roc_auc(mdl.default_probability(model.transform(rows)), "label", "score").first() for rows in (subset, holdout)]
        return percent, aucs[0]["positives"] + aucs[0]["negatives"], aucs[0]["auc"], aucs[1]["auc"]

    with ThreadPoolExecutor(max_workers=len(FIT_PERCENTS)) as pool:
        return spark.createDataFrame(list(pool.map(one, FIT_PERCENTS)),
                                     "fit_percent int, fit_rows long, fit_auc double, holdout_auc double")


def income_shock_test(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Mean risk and declines among test applicants if everyone's income fell by 0, 10, 20 or 30 percent."""
    exported = ExportedModel(spark, data_dir, model_dir)
    cut = F.col("income_cut_percent")
    applications = (read_table(spark, data_dir, "application_test")
                    .withColumn("income_cut_percent", F.explode(F.array(*map(F.lit, INCOME_CUTS))))
                    .withColumn("AMT_INCOME_TOTAL", F.col("AMT_INCOME_TOTAL") - F.col("AMT_INCOME_TOTAL") * cut / 100))
    declined = F.col("score") >= APPROVAL_THRESHOLD
    before = F.max(declined & (cut == 0)).over(Window.partitionBy(KEY))
    scored = exported.score(applications, keep=("income_cut_percent",)).select(
        cut, "score", declined.alias("declined"), before.alias("before"))
    return scored.groupBy("income_cut_percent").agg(
        F.count(F.lit(1)).alias("applicants"), F.avg("score").alias("mean_probability"),
        F.count_if("declined").alias("declined"),
        F.count_if(F.expr("declined and not before")).alias("newly_declined"),
        F.count_if(F.expr("before and not declined")).alias("no_longer_declined"))


def decline_reason_coverage(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                            setting: mdl.BoostingSetting | None = None) -> DataFrame:
    """How well the reason table explains declines: per reason text, the declined test applicants
    who receive it, and the share of declined applicants who receive any reason at all."""
    from riskloom.operators import explain
    scored, given = _scores_and_reasons(spark, data_dir, model_dir, setting)
    declined = scored.where(F.col("score") >= APPROVAL_THRESHOLD).select(KEY)
    given = given.persist(StorageLevel.MEMORY_AND_DISK)
    return explain.reason_coverage(given, declined, KEY)
