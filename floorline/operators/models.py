"""Learned estimates: cycle time of products without history, daily output ahead.

The cycle-time model is a Spark ML pipeline (imputation, indexing, a random
forest) trained on the products that have enough closed history, on the
logarithm of minutes per unit, so predictions are always positive and errors
are relative; its prediction is shrunk toward the training median by a
weight chosen on out-of-fold error. Training and scoring run as Spark jobs.
"""

from __future__ import annotations


import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions.text import trailing_number
from floorline.operators.erp import active_products
from floorline.operators.marts import _date

NUMERIC_FEATURES = ("Grupo", "Marca", "Planejador", "Produtos_Volume", "Altura", "Largura",
                    "Comprimento", "Peso_Bruto", "embalagemindividualaltura",
                    "embalagemindividuallargura", "embalagemindividualcomprimento",
                    "embalagemindividualpeso", "produtoaltura", "produtolargura",
                    "produtocomprimento", "Peso_Liquido")
CATEGORICAL_FEATURES = ("Amperagem",)


def training_rows(cycle: DataFrame, products: DataFrame, min_quantity: int = 20) -> DataFrame:
    """Products with a positive cycle time over at least ``min_quantity`` units, with features."""
    labels = (cycle.where((F.col("minutes_per_unit") > 0) & (F.col("total_quantity") >= min_quantity))
              .groupBy("product_code").agg(F.max("minutes_per_unit").alias("label")))
    return _features(products).join(labels, "product_code", "inner")


def _features(products: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    return products.select(F.col("Codigo").alias("product_code"), *cols,
                           *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in CATEGORICAL_FEATURES])


def cycle_time_pipeline(seed: int = 7) -> Pipeline:
    """Median imputation, label indexing and a regularised random forest on log minutes."""
    imputed = [f"{c}_f" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_i" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + indexed, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="log_label", numTrees=100, maxDepth=4,
                              minInstancesPerNode=10, seed=seed),
    ])


class CycleTimeModel:
    """Forest prediction shrunk toward the training median, on log minutes per unit.

    ``log_minutes = center + weight * (forest - center)`` with ``center`` the
    log of the training labels' median. The weight is the one with the
    smallest out-of-fold median absolute error on the training products, and
    it stays 0 (the median itself) unless a larger one improves that error by
    a clear margin, so attributes that carry no signal cannot make it worse.
    """

    def __init__(self, forest, center: float, weight: float):
        self.forest, self.center, self.weight = forest, center, weight

    def transform(self, df: DataFrame) -> DataFrame:
        scored = self.forest.transform(df)
        return scored.withColumn("prediction", F.lit(self.center)
                                 + F.lit(self.weight) * (F.col("prediction") - F.lit(self.center)))


SHRINK_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def fit_cycle_time_model(training: DataFrame, seed: int = 7, folds: int = 5,
                         weights=SHRINK_WEIGHTS, margin: float = 0.05) -> CycleTimeModel:
    data = (training.withColumn("log_label", F.log("label"))
            .withColumn("_fold", F.abs(F.xxhash64("product_code", F.lit(seed))) % folds).cache())

    def median_of(df: DataFrame) -> float:
        return math.log(df.agg(F.median("label").alias("m")).first()["m"])

    out_of_fold = None
    for fold in range(folds):
        train, test = data.where(F.col("_fold") != fold), data.where(F.col("_fold") == fold)
        center = median_of(train)
        scored = (cycle_time_pipeline(seed).fit(train).transform(test)
                  .select("log_label", "prediction", F.lit(center).alias("center")))
        out_of_fold = scored if out_of_fold is None else out_of_fold.unionByName(scored)
    errors = out_of_fold.agg(*[
        F.median(F.abs(F.col("center") + F.lit(w) * (F.col("prediction") - F.col("center"))
                       - F.col("log_label"))).alias(f"w{i}") for i, w in enumerate(weights)]).first()
    best = min(range(len(weights)), key=lambda i: (errors[f"w{i}"], weights[i]))
    plain = weights.index(0.0)
    if errors[f"w{best}"] > (1.0 - margin) * errors[f"w{plain}"]:
        best = plain
    return CycleTimeModel(cycle_time_pipeline(seed).fit(data), median_of(data), weights[best])


def predict_cycle_time(cycle: DataFrame, products: DataFrame, min_quantity: int = 20,
                       seed: int = 7) -> DataFrame:
    """Predicted minutes per unit for every active product, and whether it has history."""
    training = training_rows(cycle, products, min_quantity).cache()
    model = fit_cycle_time_model(training, seed)
    active = _features(active_products(products))
    scored = model.transform(active)
    history = training.select("product_code", F.lit(True).alias("has_history"))
    result = (scored.join(history, "product_code", "left")
              .select("product_code",
                      F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history"),
                      F.exp(F.col("prediction")).alias("predicted_minutes")))
    return result


def daily_cell_output(log_with_cell: DataFrame) -> DataFrame:
    """Units per work cell and start date over closed entries."""
    closed = log_with_cell.where(F.col("ended_at").isNotNull() & F.col("started_at").isNotNull())
    return closed.groupBy(trailing_number(F.col("Celula")).alias("cell"),
                          F.to_date("started_at").alias("day")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"))


def forecast_daily_output(log_with_cell: DataFrame, as_of, horizon: int = 7,
                          half_life_weeks: float = 4.0) -> DataFrame:
    """Units per work cell for each of the ``horizon`` days after ``as_of``.

    A seasonal mean: the cell's mean output on the same weekday over its whole
    history before ``as_of``, a day that may still be running. Idle days count
    as zero, and a week weighs half as much as one ``half_life_weeks`` later.
    """
    day = _date(as_of)
    age = F.datediff(day, F.col("day"))
    fade = 0.5 ** (1 / half_life_weeks)
    output = daily_cell_output(log_with_cell).where(F.col("day") <= day)
    # Days of one lag share a weekday and lie 7, 14, ... days apart.
    by_lag = (output.where(age > 0).groupBy(F.col("cell").alias("_cell"), F.pmod(age, F.lit(7)).alias("_lag"))
              .agg(F.sum(F.col("quantity") * F.pow(F.lit(fade), F.floor(age / 7))).alias("_units")))
    ahead = (output.groupBy("cell").agg(F.max(age).alias("span"))
             .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("lag", F.pmod(-F.col("ahead"), F.lit(7))))
    first = F.when(F.col("lag") == 0, 1).otherwise(0)
    last = F.floor((F.col("span") - F.col("lag")) / 7)
    weights = (F.pow(F.lit(fade), first) - F.pow(F.lit(fade), last + 1)) / F.lit(1 - fade)
    return (ahead.join(by_lag, F.col("cell").eqNullSafe(F.col("_cell")) & (F.col("lag") == F.col("_lag")), "left")
            .select("cell", F.date_add(day, F.col("ahead")).alias("day"),
                    F.coalesce(F.when(last >= first, F.col("_units") / weights), F.lit(0.0)).alias("forecast_units")))
