"""Learning the VIIRS confidence level from radiometry, to fill labels that are missing or malformed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolake.functions.confidence import canonical_viirs_label
from pyrolake.schemas import VIIRS
from pyrolake.session import work_dir
from pyrolake.tables import read_feed

LEVELS = ("low", "nominal", "high")
MEASURES = ("bright_ti4", "bright_ti5", "frp", "scan", "track")
# Labels from this day on are kept out of training, to measure the model.
TEST_FROM = dt.date(2024, 8, 1)


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``x_<name>`` for each feature; a missing measure is its own low value."""
    measures = {f"x_{m}": F.coalesce(F.nanvl(F.col(m), F.lit(-1.0)), F.lit(-1.0)) for m in MEASURES}
    between = F.coalesce(F.col("bright_ti4") - F.col("bright_ti5"), F.lit(-999.0))
    night = F.when(F.col("daynight") == "N", 1.0).when(F.col("daynight") == "D", 0.0).otherwise(-1.0)
    return rows.withColumns({**measures, "x_between": F.nanvl(between, F.lit(-999.0)), "x_night": night})


def train_confidence_model(labelled: DataFrame, path: str) -> None:
    """Fit a random forest on rows with a ``label`` (low, nominal, high) and save it at ``path``."""
    level = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("label")) - 1
    rows = with_features(labelled).withColumn("y", level.cast("double"))
    features = VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("x_")], outputCol="features")
    forest = RandomForestClassifier(labelCol="y", numTrees=20, maxDepth=7, maxBins=64, minInstancesPerNode=10,
                                    seed=1)
    Pipeline(stages=[features, forest]).fit(rows).write().save(path)


def predict_confidence(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the level that the model saved at ``path`` predicts, as ``predicted``."""
    found = PipelineModel.load(path).transform(with_features(rows))
    return found.select(*rows.columns, F.element_at(F.array(*map(F.lit, LEVELS)), F.col("prediction").cast("int") + 1)
                        .alias("predicted"))


def accuracy_report(predicted: DataFrame, training_label: str) -> dict[str, float]:
    """Share of rows predicted right, and what always predicting ``training_label`` would reach."""
    model, baseline = predicted.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")),
                                    F.avg((F.col("label") == training_label).cast("double"))).first()
    return {"accuracy": model, "baseline": baseline}


def labelled_detections(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """VIIRS rows with a readable label: those to train on, and the later ones to test with."""
    rows = read_feed(spark, base_dir, VIIRS).withColumn("label", canonical_viirs_label("confidence")).where("label is not null")
    later = F.col("acq_date") >= F.lit(TEST_FROM)
    return rows.where(~later), rows.where(later)


def viirs_confidence_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels from August on beside the levels predicted from earlier ones."""
    train, test = labelled_detections(spark, base_dir)
    path = work_dir(spark, "confidence-model")
    train_confidence_model(train, path)
    return predict_confidence(test, path).select("latitude", "longitude", "acq_date", "acq_time", "label", "predicted")
