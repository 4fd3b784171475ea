"""Models over journeys: additive delay effects and two predictors.

* :func:`delay_effect_decomposition` splits transit time into carrier and
  lane effects by least squares.  The normal equations depend only on the
  count and sum of transit per (carrier, lane) cell, so Spark reduces the
  journeys to those cells and the tiny dense system (one unknown per
  carrier and lane) is solved on the driver, as Spark ML's normal-equation
  solver does.
* :func:`train_late_risk` / :func:`train_transit_model` fit Spark ML models
  on journeys ordered before a cut-off, from facts known at order time.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.timecalc import MICROS_PER_DAY, micros_between

CUTOFF = "2025-07-01 00:00:00"


def delay_effect_decomposition(life: DataFrame) -> DataFrame:
    """transit_days = mu + carrier effect + lane effect + residual.

    Effects are centred so that their shipment-weighted means are zero; with
    connected data the solution is unique.  Output rows: ``overall`` (mu),
    then one per carrier and per lane.
    """
    rows = life.where(F.col("carrier_id").isNotNull() & F.col("transit_days").isNotNull())
    cells = rows.groupBy("carrier_id", "lane_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(micros_between("shipped_ts", "delivered_ts").cast("decimal(38,0)")).alias("us"),
    ).collect()
    spark = life.sparkSession
    schema = "factor string, level string, shipments bigint, effect_days double"
    if not cells:
        return spark.createDataFrame([], schema)
    carriers = sorted({r["carrier_id"] for r in cells})
    lanes = sorted({r["lane_id"] for r in cells})
    ci = {c: i for i, c in enumerate(carriers)}
    li = {ln: i for i, ln in enumerate(lanes)}
    nc, nl = len(carriers), len(lanes)
    n = np.array([float(r["n"]) for r in cells])
    ybar = np.array([float(r["us"]) / MICROS_PER_DAY / float(r["n"]) for r in cells])
    # Weighted design over cells: columns are mu, carrier effects, lane effects.
    x = np.zeros((len(cells), 1 + nc + nl))
    x[:, 0] = 1.0
    for k, r in enumerate(cells):
        x[k, 1 + ci[r["carrier_id"]]] = 1.0
        x[k, 1 + nc + li[r["lane_id"]]] = 1.0
    w = np.sqrt(n)
    beta, *_ = np.linalg.lstsq(x * w[:, None], ybar * w, rcond=None)
    mu, c_eff, l_eff = beta[0], beta[1:1 + nc], beta[1 + nc:]
    n_c = np.zeros(nc)
    n_l = np.zeros(nl)
    for k, r in enumerate(cells):
        n_c[ci[r["carrier_id"]]] += n[k]
        n_l[li[r["lane_id"]]] += n[k]
    shift_c = float(np.dot(n_c, c_eff) / n_c.sum())
    shift_l = float(np.dot(n_l, l_eff) / n_l.sum())
    out = [("overall", None, int(n.sum()), float(mu + shift_c + shift_l))]
    out += [("carrier", c, int(n_c[i]), float(c_eff[i] - shift_c)) for i, c in enumerate(carriers)]
    out += [("lane", ln, int(n_l[i]), float(l_eff[i] - shift_l)) for i, ln in enumerate(lanes)]
    return spark.createDataFrame(out, schema)


CATEGORICAL = ("carrier_id", "lane_id", "warehouse_id", "dest_region")
CATEGORY_FEATURES = 256


def order_time_features(df: DataFrame) -> DataFrame:
    """Features known when the order is placed.

    Category text is trimmed and lower-cased so that case and spacing
    variants share one level.  It is free text, so it is hashed into a fixed
    number of features, whatever the number of distinct values.
    """
    return df.withColumns({
        "product_category": F.lower(F.trim(F.col("product_category"))),
        "order_hour": F.hour("order_ts").cast("double"),
        "order_dow": F.dayofweek("order_ts").cast("string"),
        "order_month": F.month("order_ts").cast("string"),
        "units_f": F.coalesce(F.col("units").cast("double"), F.lit(0.0)),
        "value_f": F.log1p(F.greatest(F.coalesce(F.col("order_value").cast("double"), F.lit(0.0)),
                                      F.lit(0.0))),
        "carrier_lane": F.concat_ws("|", F.coalesce("carrier_id", F.lit("?")), "lane_id"),
    })


def _encoder(categoricals: list[str], numeric: list[str]):
    """One indexer and one encoder over all identifiers (one pass each), and the hashed category."""
    indexed = [f"{c}_ix" for c in categoricals]
    encoded = [f"{c}_oh" for c in categoricals]
    return [
        StringIndexer(inputCols=categoricals, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        FeatureHasher(inputCols=["product_category"], outputCol="category_features", numFeatures=CATEGORY_FEATURES),
        VectorAssembler(inputCols=encoded + ["category_features"] + numeric, outputCol="features", handleInvalid="keep"),
    ]


def _fit(stages, data: DataFrame) -> PipelineModel:
    """Fit with the training rows persisted, so the indexer, encoder and each
    optimizer pass do not recompute the journeys from the source tables."""
    data = data.persist()
    try:
        return Pipeline(stages=stages).fit(data)
    finally:
        data.unpersist()


def split_by_cutoff(life: DataFrame, cutoff: str = CUTOFF):
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return life.where(F.col("order_ts") < ts), life.where(F.col("order_ts") >= ts)


def train_late_risk(train: DataFrame) -> PipelineModel:
    """Logistic regression for P(late) from order-time facts."""
    data = order_time_features(train).where(F.col("on_time_flag").isin(0, 1)).withColumn(
        "label", (1 - F.col("on_time_flag")).cast("double"))
    cats = list(CATEGORICAL) + ["order_dow", "order_month"]
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001,
                            elasticNetParam=0.0, maxIter=50, tol=1e-5)
    return _fit(_encoder(cats, ["order_hour", "units_f", "value_f"]) + [lr], data)


def score_late_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(order_time_features(rows))
    return scored.select("shipment_id",
                         vector_to_array("probability")[1].alias("late_probability"))


def train_transit_model(train: DataFrame) -> PipelineModel:
    """Linear model of transit days over lane, carrier, their pairing and timing."""
    data = order_time_features(train).where(F.col("transit_days").isNotNull()).withColumn(
        "label", F.col("transit_days"))
    data = data.withColumn("baseline_f", F.col("baseline_transit_days").cast("double"))
    cats = list(CATEGORICAL) + ["carrier_lane", "order_dow", "order_month"]
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=0.001,
                           elasticNetParam=0.0, solver="l-bfgs", maxIter=100, tol=1e-5)
    return _fit(_encoder(cats, ["order_hour", "units_f", "value_f", "baseline_f"]) + [lin], data)


def score_transit_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    data = order_time_features(rows).withColumn(
        "baseline_f", F.col("baseline_transit_days").cast("double"))
    return model.transform(data).select(
        "shipment_id", F.col("prediction").alias("predicted_transit_days"))
