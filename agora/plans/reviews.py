"""Review scores, coverage and answer times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, whole_hours
from agora.functions.numbers import exact_mean, percent_of
from agora.operators.shares import reviews_per_order, share_of_total
from agora.sources.changes import merged_table
from agora.sources.tables import Tables
from agora.workspace import run_folder

REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def review_score_share(reviews: DataFrame) -> DataFrame:
    """Review rows per score (NULL its own row) and each score's percentage of all rows."""
    counts = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.select("review_score", "review_count", share_of_total("review_count").alias("review_pct")).orderBy(
        F.asc_nulls_last("review_score")
    )


def review_score_share_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_share(Tables(spark, root).order_reviews)


def review_status_counts(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per stored order status: rows of orders left-joined to reviews, reviews found, orders with none.

    Reviews are reduced per order; an order row without reviews stands for one
    joined row.
    """
    joined = orders.select("order_id", "order_status").join(reviews_per_order(reviews), "order_id", "left")
    grouped = joined.groupBy(F.col("order_status").alias("status")).agg(
        F.sum(F.coalesce(F.col("review_rows"), F.lit(1))).alias("joined_rows"),
        F.sum(F.coalesce(F.col("review_ids"), F.lit(0))).alias("review_count"),
        F.count_distinct(F.when(F.col("review_rows").isNull(), F.col("order_id"))).alias("unreviewed_orders"),
    )
    return grouped.orderBy(F.desc("joined_rows"), F.asc_nulls_last("status"))


def review_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return review_status_counts(t.shop_orders, t.order_reviews)


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score: distinct answered reviews and mean whole hours from survey to answer."""
    sent = parse_time(F.col("review_creation_date"))
    answered = parse_time(F.col("review_answer_timestamp"))
    kept = (
        reviews.distinct()
        .select("review_score", whole_hours(sent, answered).alias("_hours"))
        .where(F.col("_hours").isNotNull())
    )
    grouped = kept.groupBy("review_score").agg(F.count(F.lit(1)).alias("answered_count"), F.sum("_hours").alias("_h"))
    return grouped.select(
        "review_score", "answered_count", exact_mean(F.col("_h"), F.col("answered_count")).alias("avg_hours")
    ).orderBy(F.asc_nulls_last("review_score"))


def review_response_time_job(spark: SparkSession, root: str) -> DataFrame:
    return review_response_time(Tables(spark, root).order_reviews)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``(review_id, order_id)``: the latest answered version, values unchanged.

    The winner has the greatest answer text, then creation text, score,
    message and title (NULL lowest in each).  A ``max`` over a struct, so the
    result does not depend on row order or batch split.
    """
    version = F.struct(
        "review_answer_timestamp", "review_creation_date", "review_score", "review_comment_message", "review_comment_title"
    )
    best = reviews.groupBy("review_id", "order_id").agg(F.max(version).alias("_v"))
    return best.select("review_id", "order_id", *[F.col(f"_v.{c}").alias(c) for c in REVIEW_COLUMNS[2:]])


def upsert_latest_reviews(batch: DataFrame, target: str, current: DataFrame | None = None) -> DataFrame:
    """The latest version of every review and order pair after ``batch``, written to the new folder ``target``.

    ``current`` is the table so far.  Merging the same batch again gives the same table.
    """
    return merged_table(latest_reviews, batch.select(*REVIEW_COLUMNS), target, current)


def reviews_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The review extract merged into a new table of latest versions."""
    return upsert_latest_reviews(Tables(spark, root).order_reviews, run_folder(spark, "reviews-latest"))


# Days a survey may stay unanswered before it counts as backlog.
ANSWER_WINDOW_DAYS = 7


def review_answer_backlog(reviews: DataFrame, days: int = ANSWER_WINDOW_DAYS) -> DataFrame:
    """Per survey creation day: surveys, those still unanswered ``days`` days after creation, and the share.

    A survey is one review and order pair in its latest version (as in the
    curated reviews table), so a later answered version clears the backlog.
    It is backlog when it has no valid answer time or was answered more than
    ``days`` whole days after its creation time.  Surveys without a valid
    creation time have no day and are left out.
    """
    current = latest_reviews(reviews)
    sent = parse_time(F.col("review_creation_date"))
    answered = parse_time(F.col("review_answer_timestamp"))
    late = answered.isNull() | (answered > sent + F.make_dt_interval(days=F.lit(days)))
    surveys = current.select(sent.cast("date").alias("creation_day"), late.alias("_backlog")).where(
        F.col("creation_day").isNotNull()
    )
    grouped = surveys.groupBy("creation_day").agg(
        F.count(F.lit(1)).alias("survey_count"), F.count_if("_backlog").alias("backlog_count")
    )
    return grouped.select(
        "creation_day",
        "survey_count",
        "backlog_count",
        percent_of(F.col("backlog_count"), F.col("survey_count")).alias("backlog_pct"),
    ).orderBy("creation_day")


def review_answer_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return review_answer_backlog(Tables(spark, root).order_reviews)


def category_review_score_trend(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and survey creation month: surveys and their mean score.

    A survey is one review and order pair in its latest version, and counts
    once in every category its order holds a product of (however many lines);
    the mean is over surveys with a score.  Products without a category and
    surveys without a valid creation time are left out.  Orders are reduced to
    their distinct categories before the join, so a survey never meets its
    order's lines one by one.
    """
    surveys = latest_reviews(reviews).select(
        "order_id", month_start(parse_time(F.col("review_creation_date"))).alias("review_month"), "review_score"
    ).where(F.col("review_month").isNotNull())
    categories = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull()), "product_id")
        .select("order_id", F.col("product_category_name").alias("category"))
        .distinct()
    )
    grouped = surveys.join(categories, "order_id").groupBy("category", "review_month").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")
    )
    return grouped.select(
        "category", "review_month", "review_count", exact_mean(F.col("_s"), F.col("_n")).alias("avg_score")
    ).orderBy("category", "review_month")


def category_review_score_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_review_score_trend(t.order_reviews, t.order_items, t.products)
