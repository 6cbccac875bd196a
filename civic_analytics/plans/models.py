"""Learned models and clusters over the current-state tables (Spark MLlib).

Each job trains on a seeded random split and reports held-out quality next
to a naive baseline, so a reader can see whether the model earns its keep.
Training runs distributed: feature pipelines and estimators are MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.values import elapsed_seconds, epoch_micros
from civic_analytics.sources.workspace import work_root

SEED = 42
TEST_FRACTION = 0.25


def _materialized(rows: DataFrame) -> DataFrame:
    """Cut lineage before iterative training with a reliable checkpoint.

    Estimators scan their input once per iteration; without this every scan
    would parse the page bodies again. The checkpoint goes to the cluster's
    shared checkpoint folder.
    """
    work_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def _category(c: str):
    """Category text with blanks (NULL, '' or spaces) as 'UNKNOWN'."""
    return F.when(F.col(c).isNull() | (F.trim(c) == ""), F.lit("UNKNOWN")).otherwise(F.trim(c))


def _categorical(cols):
    stages, outs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        outs.append(f"{c}_vec")
    return stages, outs


def appraisal_value_model(parcels_now: DataFrame) -> DataFrame:
    """Predict total appraised value from land use, city, acres and land value.

    Linear regression on the log of the value. Returns one row with the
    train/test sizes and held-out RMSE and R² (in dollars), and the RMSE of
    predicting the training mean.
    """
    rows = parcels_now.where(
        F.col("total_appraised_value").isNotNull() & (F.col("total_appraised_value") > 0)
    ).select(
        _category("land_use_description").alias("land_use"),
        _category("property_city").alias("city"),
        F.coalesce("acres", F.lit(0.0)).alias("acres"),
        F.log1p(F.greatest(F.coalesce("land_appraised_value", F.lit(0.0)), F.lit(0.0))).alias("log_land"),
        F.col("total_appraised_value").alias("value"),
        F.log("total_appraised_value").alias("label"),
    )
    rows = _materialized(rows)
    train, test = rows.randomSplit([1 - TEST_FRACTION, TEST_FRACTION], seed=SEED)
    stages, vecs = _categorical(["land_use", "city"])
    assembler = VectorAssembler(inputCols=vecs + ["acres", "log_land"], outputCol="features",
                                handleInvalid="keep")
    model = Pipeline(stages=stages + [assembler, LinearRegression(regParam=0.01, maxIter=50)]).fit(train)
    scored = model.transform(test).withColumn("predicted_value", F.exp("prediction"))
    rmse = RegressionEvaluator(labelCol="value", predictionCol="predicted_value", metricName="rmse")
    r2 = RegressionEvaluator(labelCol="value", predictionCol="predicted_value", metricName="r2")
    mean_value = train.agg(F.avg("value")).first()[0] or 0.0
    baseline = test.withColumn("predicted_value", F.lit(float(mean_value)))
    spark = rows.sparkSession
    return spark.createDataFrame(
        [("linear_regression_log_value", train.count(), test.count(),
          float(rmse.evaluate(scored)), float(r2.evaluate(scored)), float(rmse.evaluate(baseline)))],
        "model string, train_rows long, test_rows long, rmse double, r2 double, baseline_rmse double",
    )


def request_closure_model(requests_now: DataFrame, days: int = 7) -> DataFrame:
    """Predict whether a request closes within ``days`` of opening from type, city and district.

    Label: closed, with a closing time no more than ``days`` after opening. Requests
    opened less than ``days`` before the newest fetch are left out: how they end is
    not known yet.
    Logistic regression; returns held-out area under ROC and the positive rate.
    """
    seconds = elapsed_seconds("date_time_opened", "date_time_closed")
    closed_fast = F.col("date_time_closed").isNotNull() & (seconds >= 0) & (seconds <= F.lit(days * 86400.0))
    rows = requests_now.where(F.col("date_time_opened").isNotNull()).select(
        _category("request_type").alias("request_type"),
        _category("city").alias("city"),
        _category("council_district").alias("district"),
        F.when(closed_fast, 1.0).otherwise(0.0).alias("label"),
        epoch_micros("date_time_opened").alias("opened"), epoch_micros("last_seen_at").alias("seen"),
    )
    rows = _materialized(rows)
    newest = rows.agg(F.max("seen")).first()[0] or 0
    rows = rows.where(F.col("opened") <= newest - days * 86_400_000_000).drop("opened", "seen")
    train, test = rows.randomSplit([1 - TEST_FRACTION, TEST_FRACTION], seed=SEED)
    stages, vecs = _categorical(["request_type", "city", "district"])
    assembler = VectorAssembler(inputCols=vecs, outputCol="features")
    model = Pipeline(stages=stages + [assembler, LogisticRegression(regParam=0.01, maxIter=50)]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    stats = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    spark = rows.sparkSession
    return spark.createDataFrame(
        [("logistic_regression", train.count(), int(stats["n"]), float(auc), float(stats["rate"] or 0.0))],
        "model string, train_rows long, test_rows long, test_auc double, positive_rate double",
    )


def request_hotspots(requests_now: DataFrame, k: int = 8) -> DataFrame:
    """Cluster request coordinates into ``k`` hotspots with request counts (k-means)."""
    rows = requests_now.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select("latitude", "longitude")
    rows = _materialized(rows)
    assembler = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
    model = Pipeline(stages=[assembler, KMeans(k=k, seed=SEED, maxIter=30)]).fit(rows)
    assigned = model.transform(rows)
    return assigned.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    ).select(F.col("cluster").cast("int"), "center_latitude", "center_longitude", "requests")
