"""Score applications as they arrive with a saved model and a saved preparation.

The fitted preparation (medians, vocabulary, dropped columns) and the model
are loaded once when the stream starts; nothing is refitted from the stream.
The history rollups are computed once, checkpointed to the shared folder, and
joined to every micro-batch as a static table.  Each batch's scores are
written to ``<output>/batch_id=<n>`` with overwrite semantics, so a batch
replayed after a restart replaces its own output and every applicant is
written exactly once.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import history as hist
from riskloom.operators import models as mdl
from riskloom.operators import prepare as prep
from riskloom.sources import sinks
from riskloom.sources.tables import read_table, stream_table

KEY = "SK_ID_CURR"


def load_scoring_model(model_dir: str):
    preparation = prep.FeaturePreparation.from_json(sinks.read_text(os.path.join(model_dir, "preparation.json")))
    model = GBTClassificationModel.load(os.path.join(model_dir, "model"))
    return preparation, model


def score_frame(df: DataFrame, preparation: prep.FeaturePreparation, model, rollups: list[DataFrame]) -> DataFrame:
    """(SK_ID_CURR, TARGET probability) for raw application rows, batch or streaming."""
    wide = preparation.transform(df, rollups, keep=())
    scored = mdl.default_probability(model.transform(mdl.assemble(wide, preparation.column_names)))
    return scored.select(KEY, F.col("score").alias("TARGET"))


def start_scoring_stream(spark: SparkSession, data_dir: str, source: str, model_dir: str, output: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream raw application rows from the Parquet file or folder ``source`` into scored rows."""
    preparation, model = load_scoring_model(model_dir)
    t = {n: read_table(spark, data_dir, n) for n in ("bureau", "previous_application", "installments_payments")}
    rollups = hist.history_rollups(t["bureau"], t["previous_application"], t["installments_payments"])
    rollups = [rollup.checkpoint(eager=True) for rollup in rollups]
    apps = stream_table(spark, source, "application_test", max_files_per_trigger)
    scores = score_frame(apps, preparation, model, rollups)
    return (scores.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(
                os.path.join(output, f"batch_id={batch_id}")))
            .trigger(availableNow=True).start())


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(KEY, "TARGET")
