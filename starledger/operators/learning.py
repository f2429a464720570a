"""Learned reports: a bot classifier over starring behaviour and a monthly star forecast.

Features are Spark aggregations per account or repository; models are MLlib estimators
trained on the cluster. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import month_bucket, utc_wall_clock

BOT_FEATURES = [
    "stars", "repos", "active_days", "active_hours", "stars_per_day", "stars_per_hour", "max_day_stars",
    "max_hour_stars", "logins", "bot_suffix", "bot_word", "login_length", "login_digits", "login_hyphens",
    "span_days", "load_delay_hours",
]


def account_labels(raw: DataFrame) -> DataFrame:
    """Per account: 1 when all its known types are Bot, 0 when all are User, else NULL."""
    typed = F.col("user_type").isNotNull()
    per = raw.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(typed).alias("_typed"),
        F.count_if(F.col("user_type") == F.lit("Bot")).alias("_bot"),
        F.count_if(F.col("user_type") == F.lit("User")).alias("_user"),
    )
    label = (
        F.when((F.col("_typed") > 0) & (F.col("_bot") == F.col("_typed")), F.lit(1.0))
        .when((F.col("_typed") > 0) & (F.col("_user") == F.col("_typed")), F.lit(0.0))
    )
    return per.select("user_id", label.alias("label"))


def account_features(raw: DataFrame) -> DataFrame:
    """Behaviour and name features per account, from every column except ``user_type``.

    Burst features come from two-level groupings (per account-day and account-hour, then per
    account), which combine map-side, so a very busy bot is never one task's whole input.
    """
    rows = raw.filter(F.col("user_id").isNotNull()).select(
        "user_id", "login", "repo_name", "starred_at", "loaded_at",
        F.floor(F.unix_seconds("starred_at") / F.lit(86400)).alias("day"),
        F.floor(F.unix_seconds("starred_at") / F.lit(3600)).alias("hour"),
    )
    daily = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("n").alias("max_day_stars"))
    hourly = rows.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_hours"), F.max("n").alias("max_hour_stars"))
    latest_login = F.max_by("login", F.struct("loaded_at", "login"))
    per = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stars"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct("login").alias("logins"),
        latest_login.alias("login"),
        F.max(F.col("login").endswith("[bot]").cast("int")).alias("bot_suffix"),
        F.max(F.lower("login").contains("bot").cast("int")).alias("bot_word"),
        ((F.max(F.unix_seconds("starred_at")) - F.min(F.unix_seconds("starred_at"))) / F.lit(86400.0))
        .alias("span_days"),
        F.avg((F.unix_seconds("loaded_at") - F.unix_seconds("starred_at")) / F.lit(3600.0)).alias("load_delay_hours"),
    )
    feats = per.join(daily, "user_id").join(hourly, "user_id").select(
        "user_id", "stars", "repos", "active_days", "active_hours",
        (F.col("stars") / F.col("active_days")).alias("stars_per_day"),
        (F.col("stars") / F.col("active_hours")).alias("stars_per_hour"),
        "max_day_stars", "max_hour_stars", "logins", "bot_suffix", "bot_word",
        F.length("login").alias("login_length"),
        F.length(F.regexp_replace("login", r"[^0-9]", "")).alias("login_digits"),
        F.length(F.regexp_replace("login", r"[^-]", "")).alias("login_hyphens"),
        "span_days", "load_delay_hours",
    )
    return feats.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BOT_FEATURES])


def is_held_out(user_id) -> F.Column:
    """Labelled accounts kept out of training to measure the classifier."""
    return F.pmod(F.col(user_id) if isinstance(user_id, str) else user_id, F.lit(5)) == 0


def bot_classifier(raw: DataFrame, seed: int = 7) -> DataFrame:
    """Score every account for being a bot, trained on labelled accounts outside the hold-out.

    Returns (user_id, labelled, bot_score, is_bot). Gradient-boosted trees from MLlib train
    on the executors over the per-account feature table.
    """
    data = account_features(raw).join(account_labels(raw), "user_id")
    train = data.filter(F.col("label").isNotNull() & ~is_held_out("user_id"))
    assembler = VectorAssembler(inputCols=BOT_FEATURES, outputCol="features")
    model = Pipeline(stages=[
        assembler,
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    score = vector_to_array("probability")[1]
    return scored.select(
        "user_id", F.col("label").isNotNull().alias("labelled"), score.alias("bot_score"),
        (score >= 0.5).alias("is_bot"))


def monthly_stars(raw: DataFrame) -> DataFrame:
    """Stars per repository and UTC month, every account type included."""
    return raw.filter(F.col("starred_at").isNotNull()).groupBy(
        "repo_name", month_bucket(utc_wall_clock("starred_at")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("stars"))


def star_forecast(raw: DataFrame, window_months: int | None = None) -> DataFrame:
    """Forecast of next month's new stars per repository from a linear trend.

    History is every full month before the month of the newest star, from the repository's
    first star on, or its last ``window_months`` if given. Over it (months without stars count
    0) a least-squares line is fitted
    with the built-in regression aggregates and read off at the month after the newest
    star's month, floored at 0. Work is one row per repository and month.
    """
    monthly = monthly_stars(raw)
    current = raw.agg(month_bucket(utc_wall_clock(F.max("starred_at")))).scalar()
    last = F.add_months(F.to_date(current), -1)
    start = F.least(F.to_date("first"), last)
    if window_months is not None:
        start = F.add_months(F.to_date(current), -window_months)
    # Each repository's rows for the months of its history, generated in place.
    months = F.explode(F.sequence(start, last, F.expr("INTERVAL 1 MONTH")))
    grid = monthly.groupBy("repo_name").agg(F.min("month").alias("first")).select(
        "repo_name", months.alias("m"), current.alias("current_month")).select(
        "repo_name", F.col("m").cast("timestamp_ntz").alias("month"), "current_month")
    filled = grid.join(monthly, ["repo_name", "month"], "left").withColumn(
        "stars", F.coalesce("stars", F.lit(0)).cast("double"))
    t = F.months_between(F.col("month"), F.col("current_month")).cast("double")
    fitted = filled.groupBy("repo_name", "current_month").agg(
        F.regr_slope("stars", t).alias("slope"),
        F.regr_intercept("stars", t).alias("intercept"),
        F.avg("stars").alias("mean_stars"),
        F.max_by("stars", "month").alias("last_month_stars"),
    )
    # The target month is one month after the current (partial) month: t = +1.
    trend = F.coalesce(F.col("intercept") + F.col("slope"), F.col("mean_stars"))
    return fitted.select(
        "repo_name",
        F.add_months(F.to_date("current_month"), 1).cast("timestamp_ntz").alias("forecast_month"),
        "last_month_stars",
        F.greatest(trend, F.lit(0.0)).alias("forecast_stars"),
    )
