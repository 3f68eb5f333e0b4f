"""Learned views of the feeds: sensor behaviour clusters and an NO2 model.

Both build their features with DataFrame aggregations and hand a compact
feature table (one row per sensor, or per hour of the month) to Spark ML,
which fits in a distributed way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanpulse.functions import hour_of_day, weekday_index
from urbanpulse.operators.aggregates import grouped_mean
from urbanpulse.operators.validity import apply_range_rule, apply_sentinel_rule
from urbanpulse.plans.common import folder_scan_readings, no2_text_readings, offset_readings

# One slot per hour of the week: weekday * 24 + hour.
WEEK_SLOTS = 7 * 24


# ------------------------------------------------------------------ clusters


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor a 168-slot weekly shape: ``sensor, level, n, profile``.

    Each slot is the sensor's mean in that weekday-hour (range rule),
    divided by the mean of its filled slots (``level``), so sensors with
    different volumes but the same rhythm look alike.  Slots without data
    are set to 1.0 (the sensor's own level).  A sensor contributes at most
    168 slot rows, so gathering them per sensor is bounded.
    """
    slots = grouped_mean(
        apply_range_rule(readings).withColumn("slot", weekday_index("time") * 24 + hour_of_day("time")),
        ["sensor", "slot"],
        "intensity",
        count_name="_n",
    )
    per_sensor = slots.groupBy("sensor").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "mean"))).alias("_m"),
        F.avg("mean").alias("level"),
        F.sum("_n").cast("bigint").alias("n"),
    )
    safe_level = F.when(F.col("level") != 0, F.col("level"))
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(WEEK_SLOTS - 1)),
        lambda i: F.coalesce(F.try_divide(F.col("_m")[i], safe_level), F.lit(1.0)),
    )
    return per_sensor.select("sensor", "level", "n", shape.alias("profile"))


def profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, KMeansModel]:
    """K-means over weekly shapes: ``sensor, cluster, level, n, distance``.

    ``distance`` is the Euclidean distance of the sensor's shape to its
    cluster centre.  There must be at least ``k`` different shapes.
    """
    # One row per sensor, read by every k-means iteration.
    features = profiles.withColumn("features", array_to_vector("profile")).persist()
    if (n_shapes := features.select("profile").distinct().count()) < k:
        raise ValueError(f"{n_shapes} different weekly shapes do not make {k} clusters")
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(features)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers_col = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    assigned = model.transform(features).withColumn("_c", F.element_at(centers_col, F.col("cluster") + 1))
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("profile", "_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return (
        assigned.select("sensor", F.col("cluster").cast("int").alias("cluster"), "level", "n", distance.alias("distance")),
        model,
    )


def sensor_profile_clusters_job(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Sensors grouped by the shape of their weekly traffic profile."""
    return profile_clusters(weekly_profiles(offset_readings(spark, base_dir)), k, seed)[0]


# --------------------------------------------------------------- NO2 model


def hourly_features(traffic_readings: DataFrame, no2_readings: DataFrame) -> DataFrame:
    """One row per (date, hour) present in both feeds.

    ``traffic`` is the pooled traffic mean of that hour, ``no2`` the pooled
    NO2 mean (the label); ``weekday`` and ``hour`` are calendar features.
    Both sides are aggregated to at most one row per hour before the join.
    """

    def hourly(df: DataFrame, measure: str, name: str) -> DataFrame:
        keyed = df.withColumn("date", F.to_date("time")).withColumn("hour", hour_of_day("time"))
        return grouped_mean(keyed, ["date", "hour"], measure, name=name)

    joined = hourly(traffic_readings, "intensity", "traffic").join(hourly(no2_readings, "no2", "no2"), ["date", "hour"])
    return joined.withColumn("weekday", weekday_index(F.col("date").cast("timestamp_ntz")))


def split_by_last_days(features: DataFrame, held_out_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train on earlier dates, hold out the last ``held_out_days`` dates.

    Only the distinct dates (a few per month) are ranked in one window.
    """
    dates = features.select("date").distinct()
    ranked = dates.withColumn("_r", F.dense_rank().over(Window.orderBy(F.desc("date"))))
    tagged = features.join(ranked, "date")
    return tagged.filter(F.col("_r") > held_out_days).drop("_r"), tagged.filter(F.col("_r") <= held_out_days).drop("_r")


def no2_model_pipeline(reg_param: float = 0.1) -> Pipeline:
    """Linear model on traffic plus one-hot hour of day and weekday."""
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["traffic", "hour_vec", "weekday_vec"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="no2", predictionCol="prediction", regParam=reg_param)
    return Pipeline(stages=[encoder, assembler, model])


def no2_from_traffic(traffic_readings: DataFrame, no2_readings: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Fit on earlier days and score the held-out hours.

    Returns ``date, hour, traffic, no2, prediction, baseline``; ``baseline``
    is the training mean of NO2, the naive forecast a model has to beat.
    """
    # One row per hour of the month: small, and read by every fitting pass.
    features = hourly_features(traffic_readings, no2_readings).persist()
    train, test = split_by_last_days(features, held_out_days)
    if train.isEmpty():
        raise ValueError(f"all {features.select('date').distinct().count()} dates that both feeds have are held out; hold out fewer than {held_out_days}")
    fitted = no2_model_pipeline().fit(train)
    # The baseline is one number (the training mean), attached as a literal.
    baseline = train.agg(F.avg("no2")).first()[0]
    scored = fitted.transform(test).withColumn("baseline", F.lit(baseline).cast("double"))
    return scored.select("date", "hour", "traffic", "no2", "prediction", "baseline")


def no2_from_traffic_model_job(
    spark: SparkSession, base_dir: str, held_out_days: int = 7, exclude_files: Iterable[str] = ()
) -> DataFrame:
    """Predict hourly NO2 from pooled traffic and calendar features; score held-out hours."""
    traffic = apply_sentinel_rule(folder_scan_readings(spark, base_dir, tuple(exclude_files)))
    return no2_from_traffic(traffic, no2_text_readings(spark, base_dir), held_out_days)


def scores(scored: DataFrame) -> DataFrame:
    """RMSE of the model and of the baseline over the held-out hours."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("no2"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("no2"), 2))).alias("baseline_rmse"),
    )

