"""How likely is a movement to be LATE? A model learnt from history.

Features are the operating company, the reporting location, the UTC hour of
day and the event type; the label is a status of exactly 'LATE'. Rows up to
a cut-off time train a logistic regression (Spark ML, distributed); every
movement is then scored, and the rows after the cut-off measure how well the
model ranks unseen movements (area under the ROC curve).

Categorical values are indexed with the values seen in training; a value
never seen (a new location) falls into one shared extra index.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.timeparts import hour_text, utc_hour
from trackside.schemas import LATE

CATEGORICAL = ["company", "location", "event"]
UNKNOWN = "<none>"


def risk_features(late_joined: DataFrame) -> DataFrame:
    """A feature row for each movement joined to the lookup.

    A movement without a status has no label; one without a time has the hour
    24, which the model treats as unknown.
    """
    return late_joined.select(
        "train_id",
        "actual_timestamp",
        F.col("loc_stanox"),
        F.col("company_name"),
        F.coalesce("company_name", F.lit(UNKNOWN)).alias("company"),
        F.coalesce("loc_stanox", F.lit(UNKNOWN)).alias("location"),
        F.coalesce("event_type", F.lit(UNKNOWN)).alias("event"),
        F.col("event_type"),
        F.coalesce(utc_hour("actual_timestamp"), F.lit(24)).alias("hour"),
        (F.col("variation_status") == LATE).cast("double").alias("label"),
    )


def _pipeline(reg_param: float, max_iter: int) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL] + ["hour"],
        outputCols=[f"{c}_vec" for c in CATEGORICAL] + ["hour_vec"],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["hour_vec"], outputCol="features"
    )
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=max_iter
    )
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


@dataclass
class RiskModel:
    model: PipelineModel
    cutoff: dt.datetime

    def score(self, features: DataFrame) -> DataFrame:
        """Each feature row with ``late_probability`` and whether it was held out."""
        scored = self.model.transform(features)
        return scored.select(
            "train_id",
            "actual_timestamp",
            "loc_stanox",
            "company_name",
            F.when(F.col("hour") < 24, hour_text("hour")).alias("actual_hour"),
            "event_type",
            (F.col("label") == 1.0).alias("is_late"),
            vector_to_array("probability")[1].alias("late_probability"),
            F.coalesce(F.col("actual_timestamp") >= F.lit(self.cutoff), F.lit(False)).alias("held_out"),
        )


def time_cutoff(features: DataFrame, train_fraction: float = 0.8) -> dt.datetime:
    """The time before which ``train_fraction`` of the rows fall (approximate quantile)."""
    seconds = features.select(F.unix_micros("actual_timestamp").cast("double").alias("t"))
    q = seconds.approxQuantile("t", [train_fraction], 0.001)[0]
    return dt.datetime.fromtimestamp(q / 1e6, tz=dt.timezone.utc)


def weighted_training_rows(history: DataFrame) -> DataFrame:
    """Training rows collapsed to one row per (features, label) with its count as weight.

    Every feature is categorical, so movements with equal features differ only
    in their label; the weighted likelihood of these rows equals that of all
    rows. The optimiser's passes then run over at most (companies x locations
    x hours x event types x 2) rows instead of the whole history.
    """
    keys = [*CATEGORICAL, "hour"]
    counts = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_late")
    )
    late = counts.select(*keys, F.lit(1.0).alias("label"), F.col("_late").cast("double").alias("weight"))
    on_time = counts.select(
        *keys, F.lit(0.0).alias("label"), (F.col("_n") - F.col("_late")).cast("double").alias("weight")
    )
    return late.unionByName(on_time).where(F.col("weight") > 0)


def fit_risk_model(
    features: DataFrame,
    model_path: str,
    cutoff: dt.datetime | None = None,
    reg_param: float = 0.01,
    max_iter: int = 50,
) -> RiskModel:
    """Train on the rows before ``cutoff`` (default: the 80% time quantile).

    Training runs on the weighted per-feature counts of those rows, which
    give the same fit as the rows themselves.

    The fitted pipeline is saved to ``model_path`` and scoring uses the saved
    copy: the artefact can be reused by later jobs, and the reloaded model
    carries no training summary (which holds the session and cannot be
    shipped to executors once the session has used observations).
    """
    if cutoff is None:
        cutoff = time_cutoff(features)
    history = features.where((F.col("actual_timestamp") < F.lit(cutoff)) & F.col("label").isNotNull())
    training = weighted_training_rows(history)
    _pipeline(reg_param, max_iter).fit(training).write().overwrite().save(model_path)
    return RiskModel(PipelineModel.load(model_path), cutoff)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the late probability on the held-out rows."""
    held = scored.where("held_out AND is_late IS NOT NULL").select(
        F.col("late_probability").alias("rawPrediction"), F.col("is_late").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
