"""A learned seed-likeness score: which candidates look like known disease genes.

A logistic regression (Spark ML, distributed L-BFGS) on the model scores and
the two network counts, trained on rows labelled 1 (seed) or 0 (negative).
Missing feature values are imputed with training means and flagged, so a
missing score is itself a signal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_FEATURES = ("RF_Score", "GPrior_Score", "ToppGene_Score", "Mantis_probability")
COUNT_FEATURES = ("direct_PPI_count", "secondary_PPI_count")


def _prepared(rows: DataFrame) -> DataFrame:
    cols = {f"{c}_f": F.col(c).cast("double") for c in SCORE_FEATURES + COUNT_FEATURES}
    cols.update({f"{c}_missing": F.col(c).isNull().cast("double") for c in SCORE_FEATURES})
    cols["label"] = F.col("Training_Score").cast("double")
    return rows.withColumns(cols)


def seed_likeness_pipeline() -> Pipeline:
    raw = [f"{c}_f" for c in SCORE_FEATURES + COUNT_FEATURES]
    imputed = [f"{c}_i" for c in SCORE_FEATURES + COUNT_FEATURES]
    flags = [f"{c}_missing" for c in SCORE_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=raw, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed + flags, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("Training_Score").isin(0.0, 1.0))


def fit_seed_likeness(annotated: DataFrame):
    return seed_likeness_pipeline().fit(_prepared(labelled(annotated)))


def with_probability(model, annotated: DataFrame) -> DataFrame:
    return model.transform(_prepared(annotated)).withColumn("probability", vector_to_array("probability")[1])


def score_seed_likeness(model, annotated: DataFrame) -> DataFrame:
    """``(loci, Gene, probability)`` for every candidate row."""
    return with_probability(model, annotated).select("loci", "Gene", "probability")
