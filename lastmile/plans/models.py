"""Predictive jobs: first-attempt failure risk and next-day dispatch volume.

Both train and score with distributed Spark operators (MLlib's logistic
regression aggregates gradients across partitions; the forecast is grouped
arithmetic over a hub x slot x date grid), so they grow with the tables.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.dates import seconds_between
from lastmile.operators.grid import cross_grid, densify
from lastmile.plans.timeofday import count_by_slot
from lastmile.sources.outputs import run_folder

CATEGORICAL = ["hub", "vehicle_model"]
NUMERIC = [
    "dispatch_hour",
    "dispatch_weekday",
    "weight_kg",
    "weight_missing",
    "cod_amount_k",
    "is_cod",
    "wait_hours",
    "address_length",
]


def attempt_features(shipments: DataFrame) -> DataFrame:
    """One row per dispatched shipment with model features and the label.

    ``failed_first`` is 1 when the shipment has a failed attempt: a failure
    cannot follow a delivery, so any failure means the first attempt failed.
    ``finished`` marks shipments whose first attempt has happened.
    """
    rows = shipments.dropDuplicates(["shipment_id"]).where(F.col("first_ofd_at").isNotNull())
    wait = seconds_between("picked_at", "first_ofd_at") / F.lit(3600.0)
    return rows.select(
        "shipment_id",
        "driver",
        "status",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.hour("first_ofd_at").cast("double").alias("dispatch_hour"),
        F.dayofweek("first_ofd_at").cast("double").alias("dispatch_weekday"),
        F.coalesce(F.col("weight_grams") / F.lit(1000.0), F.lit(0.0)).alias("weight_kg"),
        F.col("weight_grams").isNull().cast("double").alias("weight_missing"),
        F.coalesce(F.col("cod_amount") / F.lit(1000.0), F.lit(0.0)).alias("cod_amount_k"),
        F.coalesce(F.col("cod_amount") > 0, F.lit(False)).cast("double").alias("is_cod"),
        F.coalesce(F.greatest(wait, F.lit(0.0)), F.lit(0.0)).alias("wait_hours"),
        F.coalesce(F.length("drop_address"), F.lit(0)).cast("double").alias("address_length"),
        F.col("unable_at").isNotNull().cast("double").alias("failed_first"),
        (F.col("delivered_at").isNotNull() | F.col("unable_at").isNotNull()).alias("finished"),
    )


def failure_pipeline() -> Pipeline:
    """Index and one-hot the categoricals, assemble, logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *NUMERIC], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="failed_first", maxIter=50, regParam=0.01),
        ]
    )


def train_failure_model(features: DataFrame) -> PipelineModel:
    """Fit on shipments whose first attempt has happened."""
    return failure_pipeline().fit(features.where(F.col("finished")))


def held_out_metrics(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> dict[str, float]:
    """Fit on a split of finished shipments and measure the held-out part.

    Returns the area under ROC, the model's log-loss, the log-loss of the
    constant base-rate predictor, the mean predicted risk and the observed
    failure rate, all on the held-out rows (a handful of scalars).
    """
    finished = features.where(F.col("finished"))
    train, test = finished.randomSplit([1 - test_fraction, test_fraction], seed)
    model = failure_pipeline().fit(train)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
    base_rate = train.agg(F.avg("failed_first")).first()[0]
    eps = F.lit(1e-12)

    def log_loss(p):
        return -F.avg(
            F.col("failed_first") * F.log(F.greatest(p, eps))
            + (F.lit(1.0) - F.col("failed_first")) * F.log(F.greatest(F.lit(1.0) - p, eps))
        )

    row = scored.agg(
        log_loss(F.col("_p")).alias("model_log_loss"),
        log_loss(F.lit(base_rate)).alias("base_log_loss"),
        F.avg("_p").alias("mean_predicted"),
        F.avg("failed_first").alias("observed_rate"),
    ).first()
    evaluator = BinaryClassificationEvaluator(labelCol="failed_first", rawPredictionCol="rawPrediction")
    return {"auc": evaluator.evaluate(scored), **row.asDict()}


def failed_attempt_scores(shipments: DataFrame) -> DataFrame:
    """(shipment_id, hub, driver, vehicle_model, fail_probability) for shipments now out for delivery."""
    features = attempt_features(shipments)
    on_road = F.col("status") == config.OUT_FOR_DELIVERY
    # A shipment out again after a failed attempt is scored, so it must not teach the model.
    trained = train_failure_model(features.where(~F.coalesce(on_road, F.lit(False))))
    # A model just trained holds its session, which can't be sent to tasks once a job has observed metrics; a stored one doesn't.
    folder = run_folder(shipments.sparkSession, "failed_attempt_model")
    trained.write().save(folder)
    model = PipelineModel.load(folder)
    live = features.where(on_road)
    scored = model.transform(live)
    return scored.select(
        "shipment_id",
        "hub",
        "driver",
        "vehicle_model",
        vector_to_array("probability")[1].alias("fail_probability"),
    )


def dispatch_volume_forecast(
    shipments: DataFrame, time_slots: DataFrame, history_end: date, weeks: int = 4
) -> DataFrame:
    """Next-day first dispatches per hub and slot from the ``weeks`` weeks ending ``history_end``.

    forecast = 0.5 x mean of the last 7 days + 0.5 x mean of the same
    weekday over the window.  Days count from the start of regular activity on,
    quiet ones and those without any dispatch too, so the time before records
    begin does not pull the mean down.  That start is the first day with at least
    a tenth of the usual dispatches: the median day's, of the window or of its
    latest 7 days, whichever is more.  On a day that counts, a hub and slot
    without dispatches counts as zero.  Without an earlier day of the same weekday
    the last 7 days decide alone.  Hubs are those that dispatched in the window.
    """
    start = history_end - timedelta(days=7 * weeks - 1)
    target = history_end + timedelta(days=1)
    rows = shipments.withColumn("activity_date", F.to_date("first_ofd_at")).where(
        F.col("activity_date").between(F.lit(start), F.lit(history_end)) & F.col("hub").isNotNull()
    )
    counts = count_by_slot(rows, ["hub", "activity_date"], "first_ofd_at", time_slots)
    hubs = rows.select("hub").distinct()
    # At most one row for each day of the window.
    totals = {r.activity_date: r["count"] for r in rows.groupBy("activity_date").count().collect()}
    active = [totals[d] for d in sorted(totals)]
    usual = max(median(active), median(active[-7:])) if active else 0
    begin = min((d for d, n in totals.items() if 10 * n >= usual), default=target)
    regular = [F.lit(begin + timedelta(days=i)) for i in range((target - begin).days)]
    days = F.array(*regular) if regular else F.array().cast("array<date>")
    grid = cross_grid(hubs, time_slots).select("*", F.explode(days).alias("activity_date"))
    daily = densify(counts, grid, ["hub", "activity_date", "bucket_order", "time_bucket"], "orders")
    recent = F.col("activity_date") > F.lit(history_end - timedelta(days=7))
    same_weekday = F.dayofweek("activity_date") == F.dayofweek(F.lit(target))
    last_days = F.avg(F.when(recent, F.col("orders")))
    weekdays = F.avg(F.when(same_weekday, F.col("orders")))
    forecast = (F.coalesce(last_days, weekdays) + F.coalesce(weekdays, last_days)) / 2
    return daily.groupBy("hub", "bucket_order", "time_bucket").agg(forecast.alias("forecast_orders")).select(
        "hub",
        F.lit(target).alias("forecast_date"),
        "time_bucket",
        F.col("bucket_order").cast("int").alias("bucket_order"),
        "forecast_orders",
    )
