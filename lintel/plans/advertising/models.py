"""Predict hits per report as a baseline for ad performance, and forecast weekly hits per district."""

import uuid
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.dates import start_of_day
from lintel.functions.text import unpadded
from lintel.operators.copies import deduplicate_and_join
from lintel.operators.joins import lookup_join
from lintel.plans.advertising.activity import (
    raw_reports,
    reports_with_district,
    read_districts,
)
from lintel.plans.advertising.weekly import FIRST_WEEK, in_weeks
from lintel.sources.catalog import read_table
from lintel.sources.scratch import materialize
from lintel.sources.sizes import bounded_tasks
from lintel.sources.tables import Warehouse

FEATURES = ["segment", "channel", "district", "weekday", "age_band"]
# Each ad's effect (``appeal``) is shrunk towards zero by this many pseudo-observations with zero residual.
PRIOR_REPORTS = 4

# Weekly hits are clipped to within this many median absolute deviations of the district's median.
SPIKE_LIMIT = 4.0
# Weekly multipliers: exponential decay of the history weights, and damping of the forecast trend.
DECAY_FACTOR = 0.9
DAMPING = 0.5


def report_features(posts: DataFrame, districts: DataFrame) -> DataFrame:
    """Build the ``FEATURES`` for each report. None depends on hits. Ad age in days is bucketed on a log2 scale."""
    ad_buildings = materialize(
        posts.groupBy("ad_id", unpadded("centabldg")).agg(F.min("ts").alias("launched"))
    )
    ads = (
        lookup_join(ad_buildings, districts, ["centabldg"])
        .groupBy("ad_id")
        .agg(F.min("launched").alias("launched"), F.max("district").alias("district"))
    )
    reports = raw_reports(
        posts, "ts", "segment", "channel", F.col("hits").alias("stored_hits")
    )
    age_days = F.datediff(F.to_date("ts"), F.to_date("launched"))
    return (
        deduplicate_and_join(reports, "report_id", ads, ["ad_id"])
        .withColumns(
            {
                "weekday": F.weekday(F.to_date("ts")),
                "age_band": F.floor(F.log2(age_days + 1)),
            }
        )
        .select(
            "report_id", "ad_id", "ts", F.col("stored_hits").alias("hits"), *FEATURES
        )
    )


def train_hits_model(train_df: DataFrame, path: str) -> None:
    """Fit and save a linear regression on log hits, along with each ad's smoothed mean residual (``appeal``).

    All features are categorical, so a weighted fit on the mean of each combination is equivalent to fitting every row.
    """
    label = F.avg(F.log1p("hits")).alias("label")
    groups = materialize(
        train_df.groupBy(*FEATURES).agg(label, F.count("*").alias("weight"))
    )
    model = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal").fit(
        _hash_features(groups)
    )
    model.save(f"{path}/regression")
    ad_effect = F.sum(F.log1p("hits") - F.col("prediction")) / (
        F.count("*") + PRIOR_REPORTS
    )
    _with_predictions(train_df, groups, model).groupBy("ad_id").agg(
        ad_effect.alias("appeal")
    ).write.parquet(f"{path}/appeal")


def predict_hits(features: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_hits`` using the model saved at ``path``. Unseen ads and categories are treated as average."""
    model = LinearRegressionModel.load(f"{path}/regression")
    ad_effects = features.sparkSession.read.schema(
        "ad_id bigint, appeal double"
    ).parquet(f"{path}/appeal")
    scored = _with_predictions(
        lookup_join(features, ad_effects, ["ad_id"]),
        features.select(*FEATURES).distinct(),
        model,
    )
    predicted_hits = F.expm1(
        F.greatest(F.col("prediction") + F.zeroifnull("appeal"), F.lit(0.0))
    )
    return scored.select(*features.columns, predicted_hits.alias("predicted_hits"))


def weekly_series(
    reports: DataFrame, first_week: date, history: int, horizon: int
) -> DataFrame:
    """Return zero-filled ``hits`` per zero-based ``week`` for each district with a report in the history period."""
    week_index = (
        (F.datediff("week_start", F.lit(first_week)) / 7).cast("int").alias("week")
    )
    return (
        reports.filter(F.col("district").isNotNull())
        .groupBy("district", week_index)
        .agg(F.sum("hits").alias("hits"))
        .groupBy("district")
        .agg(
            F.min("week").alias("first"),
            F.map_from_entries(F.collect_list(F.struct("week", "hits"))).alias("weeks"),
        )
        .filter(F.col("first") < history)
        .withColumn(
            "week", F.explode(F.sequence(F.lit(0), F.lit(history + horizon - 1)))
        )
        .select(
            "district",
            "week",
            F.zeroifnull(F.try_element_at("weeks", F.col("week"))).alias("hits"),
        )
    )


def forecast(series: DataFrame, history: int) -> DataFrame:
    """Return the weeks after the history with ``forecast_hits`` from a damped trend fitted to outlier-clipped hits."""
    window = Window.partitionBy("district")
    is_history = F.col("week") < history
    history_hits = F.when(is_history, F.col("hits"))
    max_deviation = SPIKE_LIMIT * F.col("spread")
    clipped_hits = F.least(
        F.greatest("hits", F.col("centre") - max_deviation),
        F.col("centre") + max_deviation,
    )
    weeks_ahead = F.col("week") - (history - 1)
    weight = F.when(is_history, F.pow(DECAY_FACTOR, -weeks_ahead))
    terms = {
        "x": weeks_ahead,
        "y": clipped_hits,
        "xx": weeks_ahead * weeks_ahead,
        "xy": weeks_ahead * clipped_hits,
    }
    means = {
        name: F.sum(weight * term).over(window) / F.sum(weight).over(window)
        for name, term in terms.items()
    }
    x, y, xx, xy = map(F.col, means)
    slope = F.zeroifnull(F.try_divide(xy - x * y, xx - x * x))
    damped_steps = DAMPING * (1 - F.pow(DAMPING, weeks_ahead)) / (1 - DAMPING)
    return (
        series.withColumn("centre", F.median(history_hits).over(window))
        .withColumn(
            "spread", F.median(F.abs(history_hits - F.col("centre"))).over(window)
        )
        .withColumns(means)
        .filter(~is_history)
        .select(
            *series.columns,
            F.greatest(y + slope * (damped_steps - x), F.lit(0.0)).alias(
                "forecast_hits"
            ),
        )
    )


def ad_hits_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_before: date = date(2025, 1, 27),
) -> DataFrame:
    """Train and save a model on reports before ``train_before``, and return actual and predicted hits for the rest.

    Null and negative hits are excluded from training. Hits from ``train_before`` onwards never leak into the
    predictions, so the difference between the two columns shows which ads overperform or underperform.
    """
    posts = read_table(spark, source, "posts")
    districts = read_districts(spark, source)
    with bounded_tasks(posts, districts):
        features = materialize(report_features(posts, districts))
        before_cutoff = F.col("ts") < start_of_day(train_before)
        train_df = features.filter(before_cutoff & (F.col("hits") >= 0))
        test_df = features.filter(~before_cutoff)
        if train_df.isEmpty():
            return test_df.select(
                "report_id", "ad_id", "hits", F.lit(0.0).alias("predicted_hits")
            )
        model_path = f"{Warehouse(spark, target).path}/hits_models/{train_before}-{uuid.uuid4().hex[:8]}"
        train_hits_model(train_df, model_path)
        return materialize(
            predict_hits(test_df, model_path).select(
                "report_id", "ad_id", "hits", "predicted_hits"
            )
        )


def district_hits_forecast(
    spark: SparkSession,
    source: str,
    first_week: date = FIRST_WEEK,
    history: int = 16,
    horizon: int = 4,
) -> DataFrame:
    """Return forecast and actual hits per district for the ``horizon`` weeks after the history period.

    The history covers ``history`` weeks from ``first_week`` (a Monday). Later data does not affect the forecast.
    """
    posts = read_table(spark, source, "posts").filter(
        in_weeks(first_week, history + horizon)
    )
    districts = read_districts(spark, source)
    with bounded_tasks(posts, districts):
        series = materialize(
            weekly_series(
                reports_with_district(posts, districts), first_week, history, horizon
            )
        )
    week_start = F.date_add(F.lit(first_week), 7 * F.col("week")).alias("week_start")
    return forecast(series, history).select(
        "district", week_start, F.col("hits").alias("actual_hits"), "forecast_hits"
    )


def _with_predictions(
    df: DataFrame, distinct_features: DataFrame, model: LinearRegressionModel
) -> DataFrame:
    """Add the model's ``prediction`` column, scoring each distinct feature combination only once."""
    predictions = materialize(
        model.transform(_hash_features(distinct_features)).select(
            *FEATURES, "prediction"
        )
    )
    return lookup_join(df, predictions, FEATURES, null_safe=True)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=1024,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    return hasher.transform(df)
