"""Models learned from the catalogue with Spark ML: revenue regression, hit
classification and next-day list popularity.

Features are built with DataFrame expressions; model fitting is distributed by
Spark ML.  Held-out rows are chosen by a rule on the id (every fifth title), so a
run is reproducible and never trains on what it scores.
"""

from __future__ import annotations

import math


from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.plans.lists import best_entry_per_title
from cinelake.plans.marts import financed_movies

# Ridge penalty of the linear models (features are standardized by the solvers).
REG_PARAM = 0.1

NUMERIC_FEATURES = [
    "log_budget", "runtime_f", "release_year_f", "release_month_f", "log_votes", "vote_average_f",
    "log_popularity", "companies", "countries",
]


def title_features(movies: DataFrame, details_snapshot: DataFrame) -> DataFrame:
    """Per financed title: allowed features (never revenue, profit or ROI) plus labels.

    Features: budget, runtime, genre ids, original language, release year and month,
    votes, rating, popularity and the number of companies and countries.
    """
    shape = details_snapshot.select(
        F.col("id").alias("movie_id"),
        F.transform(F.coalesce(F.col("genres"), F.array()), lambda g: g["id"].cast("string")).alias("genre_tokens"),
        F.coalesce(F.size("production_companies"), F.lit(0)).cast("double").alias("companies"),
        F.coalesce(F.size("production_countries"), F.lit(0)).cast("double").alias("countries"),
    )
    fin = financed_movies(movies)
    return fin.join(shape, "movie_id").select(
        "movie_id",
        F.log1p("budget").alias("log_budget"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("runtime_f"),
        F.coalesce(F.year("release_date").cast("double"), F.lit(0.0)).alias("release_year_f"),
        F.coalesce(F.month("release_date").cast("double"), F.lit(0.0)).alias("release_month_f"),
        F.log1p(F.coalesce(F.col("vote_count"), F.lit(0))).alias("log_votes"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("vote_average_f"),
        F.log1p(F.coalesce(F.col("popularity"), F.lit(0.0))).alias("log_popularity"),
        "companies",
        "countries",
        F.coalesce(F.nullif(F.col("original_language"), F.lit("")), F.lit("(none)")).alias("language"),
        "genre_tokens",
        F.log("revenue").alias("log_revenue"),
        (F.col("roi") >= 1).alias("hit"),
        (F.col("movie_id") % 5 == 0).alias("held_out"),
    )


def _feature_stages() -> list:
    return [
        StringIndexer(inputCol="language", outputCol="language_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["language_idx"], outputCols=["language_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(
            inputCols=NUMERIC_FEATURES + ["language_vec", "genre_vec"], outputCol="features", handleInvalid="keep"
        ),
    ]


def _revenue_model() -> Pipeline:
    """Ridge regression of log revenue on the title features."""
    return Pipeline(
        stages=_feature_stages()
        + [LinearRegression(featuresCol="features", labelCol="log_revenue", regParam=REG_PARAM, elasticNetParam=0.0)]
    )


def revenue_regression(movies: DataFrame, details_snapshot: DataFrame) -> DataFrame:
    """Predicted box office of held-out financed titles (trained on the others)."""
    data = title_features(movies, details_snapshot)
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    model = _revenue_model().fit(train)
    return model.transform(test).select("movie_id", F.exp("prediction").alias("predicted_revenue"))


def hit_classifier(movies: DataFrame, details_snapshot: DataFrame) -> DataFrame:
    """Probability that a held-out financed title at least doubles its budget (ROI >= 1).

    A hit means log(revenue) >= log(2 x budget).  The revenue model of
    :func:`revenue_regression` is fitted on the training titles; the score is the chance
    that a title's log revenue clears log(2 x budget), treating the training residuals
    as normal (logistic approximation of the normal distribution function).
    """
    data = title_features(movies, details_snapshot)
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    model = _revenue_model().fit(train)
    spread = model.transform(train).agg(F.stddev_pop(F.col("log_revenue") - F.col("prediction"))).first()[0]
    spread = max(spread or 0.0, 1e-3)
    z = (F.col("prediction") - F.col("log_budget") - F.lit(math.log(2.0))) / F.lit(spread)
    scored = model.transform(test).select(
        "movie_id",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-1.702) * z))).alias("score"),
        F.col("hit").alias("actual_hit"),
    )
    return scored.select("movie_id", "score", (F.col("score") >= 0.5).alias("predicted_hit"), "actual_hit")


def list_popularity_forecast(list_entries: DataFrame) -> DataFrame:
    """Popularity on the day after the newest load of every title listed on that newest day.

    Daily series per (list, title) are the best popularity of each listed day.  A linear
    model on log popularity learns tomorrow's value from the last three listed values
    and the gap since the previous listing, trained on all consecutive day pairs; it
    then scores the newest loaded day.  Titles that left a list before it get no forecast.
    """
    daily = best_entry_per_title(list_entries)
    by_series = Window.partitionBy("list_type", "movie_id").orderBy("ingest_date")
    lp = F.log1p("popularity")
    feats = daily.select(
        "list_type", "movie_id", "ingest_date", "popularity",
        lp.alias("lag0"),
        F.coalesce(F.lag(lp, 1).over(by_series), lp).alias("lag1"),
        F.coalesce(F.lag(lp, 2).over(by_series), F.lag(lp, 1).over(by_series), lp).alias("lag2"),
        F.coalesce(
            F.datediff("ingest_date", F.lag("ingest_date", 1).over(by_series)), F.lit(0)
        ).cast("double").alias("gap"),
        F.lead(lp, 1).over(by_series).alias("next_value"),
        F.datediff(F.lead("ingest_date", 1).over(by_series), "ingest_date").alias("next_gap"),
    )
    assembler = VectorAssembler(inputCols=["lag0", "lag1", "lag2", "gap"], outputCol="features")
    train = assembler.transform(feats.where((F.col("next_gap") == 1) & F.col("next_value").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="next_value", regParam=0.01).fit(train)
    newest = list_entries.agg(F.max("ingest_date")).first()[0]
    latest = assembler.transform(feats.where(F.col("ingest_date") == F.lit(newest)))
    return model.transform(latest).select(
        "list_type",
        "movie_id",
        F.col("ingest_date").alias("last_date"),
        F.date_add("ingest_date", 1).alias("forecast_date"),
        F.col("popularity").alias("last_popularity"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_popularity"),
    )
