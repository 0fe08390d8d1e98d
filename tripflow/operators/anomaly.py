"""Fare anomaly scoring.

A robust linear model predicts each clean trip's fare from its distance, its
duration, its rate code and its pickup and dropoff zones. It is fitted by
iteratively reweighted least squares with Huber weights: each round is one
distributed pass of MLlib's normal-equation solver (the Gram matrix of the
features is summed across partitions and solved on the driver; with a few
hundred one-hot features it is small), followed by one pass that estimates the
residual scale as a median absolute residual with a quantile sketch. A handful of
passes therefore replaces an iterative optimiser's dozens, and thousand-mile
trips or keyed-in fares are down-weighted instead of pulling the fit.

A trip's score is its residual in units of the robust scale; a trip is flagged
when the score exceeds ``threshold`` in either direction: a likely meter or entry
error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import session
from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP

SCORE_THRESHOLD = 6.0
HUBER_K = 1.345
MAD_TO_SIGMA = 1.4826
CATEGORICAL = [C.RATECODE, C.PU_ID, C.DO_ID]


def trip_features(trips: DataFrame) -> DataFrame:
    """Numeric and categorical inputs of the fare model."""
    return trips.select(
        *[F.col(f"`{c}`") for c in trips.columns],
        (TP.duration_micros() / F.lit(60_000_000.0)).alias("duration_min"),
        F.coalesce(F.nanvl(C.DISTANCE, F.lit(0.0)), F.lit(0.0)).alias("_distance"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"_{c}_key") for c in CATEGORICAL],
    )


def feature_pipeline() -> Pipeline:
    """Index and one-hot encode the categories (one pass for all three), then assemble."""
    indexer = StringIndexer(
        inputCols=[f"_{c}_key" for c in CATEGORICAL], outputCols=[f"_{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in CATEGORICAL], outputCols=[f"_{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=["_distance", "duration_min", *[f"_{c}_vec" for c in CATEGORICAL]], outputCol="_features", handleInvalid="keep"
    )
    return Pipeline(stages=[indexer, encoder, assembler])


def _robust_scale(scored: DataFrame) -> float:
    """Median absolute residual, scaled to a normal sigma (one sketch pass)."""
    mad = scored.select(
        F.percentile_approx(F.abs(F.col(C.FARE) - F.col("expected_fare")), 0.5, 10_000).alias("mad")
    ).first()["mad"]
    return MAD_TO_SIGMA * mad if mad else 0.0


def fit_fare_model(features: DataFrame, rounds: int = 3):
    """Huber regression by reweighted least squares; returns (model, residual scale)."""
    weighted = features.withColumn("_w", F.lit(1.0))
    model, scale = None, 0.0
    for _ in range(rounds):
        regression = LinearRegression(
            featuresCol="_features", labelCol=C.FARE, predictionCol="expected_fare", weightCol="_w", solver="normal", regParam=0.0
        )
        model = regression.fit(weighted)
        scored = model.transform(features)
        scale = _robust_scale(scored)
        if scale <= 0:
            break
        cut = F.lit(HUBER_K * scale)
        residual = F.abs(F.col(C.FARE) - F.col("expected_fare"))
        weighted = scored.withColumn("_w", F.when(residual <= cut, F.lit(1.0)).otherwise(cut / residual)).drop("expected_fare")
    return model, scale


def score_fares(clean: DataFrame, threshold: float = SCORE_THRESHOLD, rounds: int = 3) -> DataFrame:
    """Each clean trip with its expected fare, residual, score and flag.

    The model reads its inputs several times, so the assembled features are
    written once to the shared checkpoint folder and every pass reads them there
    instead of recomputing the clean trips. A fare that is no number can't be scored:
    such a trip is flagged and has no score.
    """
    session.shared_root(clean.sparkSession)
    trips = trip_features(clean.where(F.col(C.FARE).isNotNull())).checkpoint(eager=True)
    usable = trips.where(~F.isnan(C.FARE))
    features = feature_pipeline().fit(usable).transform(usable).checkpoint(eager=True)
    model, scale = fit_fare_model(features, rounds)
    unscored = trips.where(F.isnan(C.FARE)).withColumn("expected_fare", F.lit(None).cast("double"))
    scored = model.transform(features).select(unscored.columns).unionByName(unscored)
    residual = F.col(C.FARE) - F.col("expected_fare")
    score = residual / F.lit(scale if scale > 0 else 1.0)
    return scored.select(
        "VendorID",
        C.PICKUP,
        C.DROPOFF,
        C.PU_ID,
        C.DO_ID,
        C.RATECODE,
        C.DISTANCE,
        F.round("duration_min", 4).alias("duration_min"),
        C.FARE,
        F.round("expected_fare", 2).alias("expected_fare"),
        F.round(residual, 2).alias("residual"),
        F.round(score, 3).alias("anomaly_score"),
        F.coalesce(F.abs(score) > F.lit(threshold), F.lit(True)).alias("is_anomaly"),
    )
