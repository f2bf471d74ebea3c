"""Category-by-region demand forecasting from daily catalog-price sales.

Daily sales per category and region are the training rows; the model is a
Spark ML linear regression on category and region indicators, their
interaction with the weekday, and a linear trend.  Training and scoring run
distributed; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import line_amount
from tillwright.operators.sales import current_bronze


def daily_sales(scans: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-price sales per category, region and local day."""
    cur = current_bronze(scans)
    return (cur.join(stores.select("store_id", F.col("timezone").alias("region")), "store_id")
            .join(catalog.select("item_upc", F.col("category_name").alias("category"), "item_price"),
                  "item_upc")
            .groupBy("category", "region", F.to_date("scan_ts").alias("sales_date"))
            .agg(F.sum(line_amount("unit_qty", "item_price", "decimal(21,2)")).cast("double").alias("net_sales")))


def _features(df: DataFrame, origin) -> DataFrame:
    return (df.withColumn("region_key", F.coalesce(F.col("region"), F.lit("unknown")))
            .withColumn("weekday", F.dayofweek("sales_date").cast("string"))
            .withColumn("trend", F.datediff("sales_date", F.lit(origin)).cast("double"))
            .withColumn("cat_day", F.concat_ws("|", "category", "weekday")))


def fit_forecaster(daily: DataFrame, origin) -> PipelineModel:
    """Fit the regression on daily sales; ``origin`` is the trend's day zero."""
    stages = []
    for col in ("category", "region_key", "weekday", "cat_day"):
        stages.append(StringIndexer(inputCol=col, outputCol=f"{col}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in ("category", "region_key", "weekday", "cat_day")],
                                outputCols=[f"{c}_oh" for c in ("category", "region_key", "weekday", "cat_day")],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["category_oh", "region_key_oh", "weekday_oh", "cat_day_oh", "trend"],
                                  outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="net_sales", regParam=0.1,
                                   elasticNetParam=0.0, maxIter=50))
    return Pipeline(stages=stages).fit(_features(daily, origin))


def forecast(model: PipelineModel, keys: DataFrame, origin) -> DataFrame:
    """Predicted sales for ``keys`` rows of (category, region, sales_date)."""
    return (model.transform(_features(keys, origin))
            .select("category", "region", "sales_date",
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_net_sales")))


def sales_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Fit on all days and forecast the ``horizon`` days after the last one per series."""
    bounds = daily.agg(F.min("sales_date").alias("first"), F.max("sales_date").alias("last")).first()
    model = fit_forecaster(daily, bounds["first"])
    series = daily.select("category", "region").distinct()
    future = series.select("category", "region", F.explode(F.sequence(
        F.date_add(F.lit(bounds["last"]), 1), F.date_add(F.lit(bounds["last"]), horizon))).alias("sales_date"))
    return forecast(model, future, bounds["first"])
