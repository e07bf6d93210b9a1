"""Streams give the batch results, across many batches and across a restart."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import history as hist
from riskloom.plans import model_jobs
from riskloom.sources.tables import read_table
from riskloom.streaming import installments, scoring


def _write_parts(df, folder, parts):
    rows = df.withColumn("_part", F.pmod(F.xxhash64("SK_ID_CURR", "DAYS_INSTALMENT", "SK_ID_PREV"), F.lit(parts)))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{p}"))


def _merge_to(src_folders, dest, prefix):
    os.makedirs(dest, exist_ok=True)
    for i, f in enumerate(src_folders):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(dest, f"{prefix}{i}-{name}"))


def _compare(got, expected):
    g = got.toPandas().sort_values("SK_ID_CURR").reset_index(drop=True)
    e = expected.toPandas().sort_values("SK_ID_CURR").reset_index(drop=True)
    assert len(g) == len(e) and (g.SK_ID_CURR.values == e.SK_ID_CURR.values).all()
    assert np.allclose(g.MEAN_PAYMENT_DELAY, e.MEAN_PAYMENT_DELAY, equal_nan=True)
    assert np.allclose(g.LATE_PAYMENT_RATE, e.LATE_PAYMENT_RATE)


def test_instalment_stream_survives_restart(spark, sf0001, tmp_path):
    inst = read_table(spark, sf0001, "installments_payments")
    staged = str(tmp_path / "staged")
    _write_parts(inst, staged, 4)
    parts = [os.path.join(staged, f"part{p}") for p in range(4)]
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _merge_to(parts[:2], source, "early")
    q = installments.start_installment_rollup_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 2
    early = spark.read.parquet(source)
    _compare(installments.current_rollup(spark, out), hist.installment_rollup(early))
    # New files arrive while the stream is stopped; the restart picks up only those.
    _merge_to(parts[2:], source, "late")
    q = installments.start_installment_rollup_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _compare(installments.current_rollup(spark, out), hist.installment_rollup(inst))
    assert sorted(os.listdir(out)) == ["table-0", "table-1"]


def test_scoring_stream_equals_batch(spark, sf0001, tmp_path):
    export = str(tmp_path / "export")
    batch = model_jobs.export_scores(spark, sf0001, export).toPandas().set_index("SK_ID_CURR")
    apps = read_table(spark, sf0001, "application_test")
    source = str(tmp_path / "apps")
    apps.repartition(3).write.parquet(source)
    q = scoring.start_scoring_stream(spark, sf0001, source, export, str(tmp_path / "out"),
                                     str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    streamed = scoring.read_scores(spark, str(tmp_path / "out")).toPandas()
    assert streamed.SK_ID_CURR.is_unique and len(streamed) == len(batch)
    s = streamed.set_index("SK_ID_CURR").loc[batch.index, "TARGET"].to_numpy()
    assert np.allclose(s, batch["TARGET"].to_numpy(), rtol=1e-12, atol=0)
    assert ((s >= 0) & (s <= 1)).all()
