"""Products to recommend: candidates for each user, ranked by a model learned from the week before.

Candidates are the products a user looked at and the best sellers that they have not bought, so their
number grows with what users did and never with users times products.  A logistic regression learns
from the last full week which of the candidates before it were then bought; it is saved, and scoring
reads it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.time import ntz
from verdant.operators.events import event_rows
from verdant.session import scratch_dir
from verdant.sources.logs import read_log_entries
from verdant.sources.operational import read_table

MOMENT = dt.datetime(2024, 6, 24)
WEEK = dt.timedelta(days=7)
TOP = 10
SPARE = 20  # best sellers that a user has not bought, beyond which the model has no choice
FEATURES = ("all_sales", "month_sales", "week_sales", "month_views", "own_views", "own_recency")


def read_purchases(spark: SparkSession, root: str) -> DataFrame:
    """user_id, product_id and time of every transaction item; repeated rows count once."""
    transactions = read_table(spark, root, "shop_transactions").select(F.col("id").alias("transaction_id"), "user_id", F.col("created_at").alias("time"))
    items = read_table(spark, root, "transaction_items").select("id", "transaction_id", "product_id").where("transaction_id IS NOT NULL AND product_id IS NOT NULL")
    # Dealt by transaction first: the same shuffle serves the repeated rows and the join.
    items, transactions = (df.repartition("transaction_id").distinct() for df in (items, transactions))
    return items.join(transactions, "transaction_id").select("user_id", "product_id", "time")


def read_views(spark: SparkSession, root: str) -> DataFrame:
    """user_id, product_id and local time of every time a product was opened."""
    events = event_rows(read_log_entries(spark, f"{root}/app_log_entries.parquet")).where("event_table = 'transformed_open_product'")
    return events.select("user_id", F.col("argument").alias("product_id"), F.col("timestamp").alias("time")).where("product_id IS NOT NULL")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a folder of their own because they are read many times."""
    path = f"{scratch_dir(rows.sparkSession, 'recommendations')}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Purchases and product views, worked out once for all that is learned and scored from them."""
    return _stored(read_purchases(spark, root), "purchases"), _stored(read_views(spark, root), "views")


def _since(moment: dt.datetime, days: int) -> F.Column:
    return F.count_if(F.col("time") >= ntz(moment - dt.timedelta(days=days)))


def open_products(products: DataFrame, purchases: DataFrame, views: DataFrame, moment: dt.datetime) -> DataFrame:
    """Products that someone bought or opened before ``moment`` and that were not deleted by then,
    with how they sold and were viewed lately."""
    there = products.where(F.col("deleted_at").isNull() | (F.col("deleted_at") >= ntz(moment))).select(F.col("id").alias("product_id")).distinct()
    sold = purchases.groupBy("product_id").agg(F.count("*").alias("sales"), _since(moment, 28).alias("month_sales"), _since(moment, 7).alias("week_sales"))
    seen = views.groupBy("product_id").agg(F.count("*").alias("views"), _since(moment, 28).alias("month_views"))
    known = sold.join(seen, "product_id", "full_outer").na.fill(0)
    logs = {c: F.log1p(c) for c in ("month_sales", "week_sales", "month_views")}
    return known.join(there, "product_id", "left_semi").withColumns({"all_sales": F.log1p("sales"), **logs})


def candidates(products: DataFrame, purchases: DataFrame, views: DataFrame, moment: dt.datetime) -> DataFrame:
    """Users with the products to choose from for them at ``moment``, and the model's features.

    A user who bought k products gets the first k + ``SPARE`` best sellers, less what they bought, so at
    least ``SPARE`` remain where there are so many.  Users are all who bought or opened anything.
    """
    purchases, views = (df.where(F.col("time") < ntz(moment)) for df in (purchases, views))
    offered = open_products(products, purchases, views, moment)
    bought = purchases.where("user_id IS NOT NULL").select("user_id", "product_id").distinct()
    own = views.where("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(F.count("*").alias("own_views"), F.max("time").alias("last"))
    users = bought.select("user_id", F.lit(1).alias("k")).unionByName(own.select("user_id", F.lit(0).alias("k"))).groupBy("user_id").agg(F.sum("k").alias("k"))
    users = _stored(users, "users")
    most = users.agg(F.max("k")).first()[0] or 0
    # Only as many places as the longest list needs are given out, so few rows meet in one task.
    place = F.row_number().over(Window.orderBy(F.desc("month_sales"), F.desc("sales"), F.desc("views"), "product_id"))
    ranked = offered.select("product_id", place.alias("place")).where(F.col("place") <= most + SPARE)
    popular = users.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("k") + SPARE).cast("int"))).alias("place")).join(ranked, "place")
    pairs = popular.select("user_id", "product_id").unionByName(own.select("user_id", "product_id")).distinct()
    days = F.timestamp_diff("HOUR", F.col("last"), ntz(moment)) / 24
    return pairs.join(bought, ["user_id", "product_id"], "left_anti").join(own, ["user_id", "product_id"], "left").join(offered, "product_id").select(
        "user_id", "product_id", "sales", "all_sales", "month_sales", "week_sales", "month_views",
        F.log1p(F.coalesce("own_views", F.lit(0))).alias("own_views"),
        F.coalesce(F.exp(-days / 7), F.lit(0.0)).alias("own_recency"),
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def learn(spark: SparkSession, root: str, moment: dt.datetime, model_path: str, history: tuple[DataFrame, DataFrame] | None = None) -> None:
    """Learns from the week before ``moment`` which candidates are bought, and saves the model.
    ``history`` is what :func:`read_history` returned, where it was read already."""
    purchases, views = history or read_history(spark, root)
    start = moment - WEEK
    later = purchases.where((F.col("time") >= ntz(start)) & (F.col("time") < ntz(moment))).select("user_id", "product_id").distinct()
    rows = candidates(read_table(spark, root, "products"), purchases, views, start)
    labelled = rows.join(later.withColumn("label", F.lit(1.0)), ["user_id", "product_id"], "left").na.fill(0.0, ["label"])
    rows = _stored(labelled.select("label", *FEATURES), "rows")
    LogisticRegression(maxIter=30, regParam=1e-6).fit(_with_features(rows)).write().save(model_path)


def recommend(
    spark: SparkSession, root: str, moment: dt.datetime, model_path: str, top: int = TOP, history: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """The ``top`` candidates of each user by the saved model; equal scores go by sales."""
    rows = candidates(read_table(spark, root, "products"), *(history or read_history(spark, root)), moment)
    scored = LogisticRegressionModel.load(model_path).transform(_with_features(rows)).withColumn("score", vector_to_array("probability")[1])
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("month_sales"), F.desc("sales"), "product_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("user_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, root: str, moment: dt.datetime = MOMENT) -> DataFrame:
    """Ten products for each user at ``moment``, by a model learned just before."""
    model_path = f"{scratch_dir(spark, 'recommendations')}/model"
    history = read_history(spark, root)
    learn(spark, root, moment, model_path, history)
    return recommend(spark, root, moment, model_path, history=history)
