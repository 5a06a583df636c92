"""Orders, payment methods, calendar and category revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.dates import month_start, parse_time, weekday_name, weekday_number
from agora.functions.numbers import exact_mean
from agora.functions.numbers import percent_of
from agora.operators.shares import category_lines_per_order, order_rows, payments_per_order, share_of_total
from agora.operators.versions import current_purchases, distinct_lines, distinct_payments, latest_order_versions
from agora.plans.common import is_delivered, result_money
from agora.plans.delivery import deliveries_with_buyers
from agora.sources.tables import Tables


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Order rows per stored status and each status's percentage of all rows.

    Columns: status, order_count, order_pct.  Largest count first.
    """
    counts = orders.groupBy(F.col("order_status").alias("status")).agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select("status", "order_count", share_of_total("order_count").alias("order_pct")).orderBy(
        F.desc("order_count"), F.asc_nulls_last("status")
    )


def order_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_mix(Tables(spark, root).shop_orders)


def revenue_by_customer_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer state: delivered orders with a payment, their payment total, payment per order.

    Payments are summed per order first and joined as one row per order; each
    joined order row (and each repeated account row) adds that order's total,
    which is what joining every payment row and summing gives.  Columns: state,
    order_count, revenue, avg_order_value.  Highest revenue first.
    """
    delivered = deliveries_with_buyers(orders, customers).where("delivered").select("order_id", "customer_state")
    joined = delivered.join(payments_per_order(payments), "order_id")
    grouped = joined.groupBy(F.col("customer_state").alias("state")).agg(
        F.count_distinct("order_id").alias("order_count"), result_money(F.sum("pay_value")).alias("revenue")
    )
    return grouped.select(
        "state",
        "order_count",
        "revenue",
        exact_mean(F.col("revenue"), F.col("order_count"), total_scale=2).alias("avg_order_value"),
    ).orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("state"))


def revenue_by_customer_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_by_customer_state(t.shop_orders, t.shop_customers, t.order_payments)


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Order rows per calendar month of a valid purchase time, any status. Oldest first."""
    month = month_start(parse_time(F.col("order_purchase_timestamp")))
    return (
        orders.select(month.alias("order_month"))
        .where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("order_month")
    )


def monthly_order_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_order_volume(Tables(spark, root).shop_orders)


def top_categories_by_revenue(
    items: DataFrame, products: DataFrame, payments: DataFrame, orders: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` categories with most payment revenue over delivered orders.

    The specification joins lines, products, payments and delivered order rows,
    so an order's payments count once per line in the category (and per order
    row) and each price once per payment.  The same weights are applied here to
    per-order totals instead of materialising every combination: for an order
    with ``m`` delivered rows, ``p`` payments worth ``V`` and ``i`` lines in the
    category priced ``P`` in all, revenue gains ``m*i*V`` and the price mean
    gains ``m*p*P`` over ``m*p*i`` rows.  Columns: category, order_count,
    revenue, avg_item_price.  NULL revenue ranks highest; ties go to the
    smaller category.
    """
    lines = category_lines_per_order(items, products)
    delivered = order_rows(orders.where(is_delivered()))
    joined = lines.join(payments_per_order(payments), "order_id").join(delivered, "order_id")
    weight = F.col("order_rows") * F.col("pay_rows")
    grouped = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        result_money(F.sum(F.col("pay_value") * (F.col("order_rows") * F.col("lines")))).alias("revenue"),
        F.sum(F.col("price_sum") * weight).alias("_price_total"),
        F.sum(weight * F.col("lines")).alias("_price_rows"),
    )
    return (
        grouped.select(
            "category",
            "order_count",
            "revenue",
            exact_mean(F.col("_price_total"), F.col("_price_rows"), total_scale=2).alias("avg_item_price"),
        )
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("category"))
        .limit(k)
    )


def top_categories_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_categories_by_revenue(t.order_items, t.products, t.order_payments, t.shop_orders)


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, total value, value per distinct order, share of all value.

    All payment rows count, including orders absent from the orders table.
    Highest revenue first.
    """
    grouped = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        result_money(F.sum("payment_value")).alias("revenue"),
        F.count_distinct("order_id").alias("_orders"),
    )
    return grouped.select(
        "payment_type",
        "payment_count",
        "revenue",
        exact_mean(F.col("revenue"), F.col("_orders"), total_scale=2).alias("avg_order_value"),
        share_of_total("revenue", scale=2).alias("revenue_pct"),
    ).orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("payment_type"))


def payment_method_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_mix(Tables(spark, root).order_payments)


def weekday_sales(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows and value per weekday of a valid purchase time, any status.

    Each order row joins its order's payments; the per-order payment count and
    total stand in for the joined rows.  Columns: weekday_name, weekday_number,
    payment_count, revenue.  Sunday first.
    """
    purchased = orders.select("order_id", parse_time(F.col("order_purchase_timestamp")).alias("_t")).where(
        F.col("_t").isNotNull()
    )
    joined = purchased.join(payments_per_order(payments), "order_id")
    return (
        joined.groupBy(weekday_name(F.col("_t")).alias("weekday_name"), weekday_number(F.col("_t")).alias("weekday_number"))
        .agg(F.sum("pay_rows").alias("payment_count"), result_money(F.sum("pay_value")).alias("revenue"))
        .orderBy("weekday_number")
    )


def weekday_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekday_sales(t.shop_orders, t.order_payments)


def _monthly_paid_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of a valid purchase of current orders: the orders' non-NULL payment value (0 if none)."""
    current = latest_order_versions(orders).select(
        "order_id", month_start(parse_time(F.col("order_purchase_timestamp"))).alias("order_month")
    ).where(F.col("order_month").isNotNull())
    paid = distinct_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    return (
        current.join(paid, "order_id", "left")
        .groupBy("order_month")
        .agg(result_money(F.coalesce(F.sum("_paid"), F.lit(0))).alias("revenue"))
    )


def monthly_revenue_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value per purchase month and its change against the previous calendar month.

    The month series is tiny after aggregation, so the ordered window over it
    is cheap; a gap month leaves ``prev_revenue`` NULL.
    """
    monthly = _monthly_paid_value(orders, payments)
    w = Window.orderBy("order_month")
    prev_month = F.lag("order_month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("order_month"), -1), F.lag("revenue").over(w))
    with_prev = monthly.withColumn("prev_revenue", prev)
    return with_prev.select(
        "order_month",
        "revenue",
        "prev_revenue",
        percent_of(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), scale=2).alias("growth_pct"),
    ).orderBy("order_month")


def monthly_revenue_growth_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_revenue_growth(t.shop_orders, t.order_payments)


def cumulative_monthly_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value per purchase month and its running total from the first month."""
    monthly = _monthly_paid_value(orders, payments)
    running = F.sum("revenue").over(Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("order_month", "revenue", result_money(running).alias("cumulative_revenue")).orderBy(
        "order_month"
    )


def cumulative_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cumulative_monthly_revenue(t.shop_orders, t.order_payments)


def installments_profile(payments: DataFrame) -> DataFrame:
    """Per number of installments on card payments: payments, total value and mean value."""
    cards = distinct_payments(payments).where(F.col("payment_type") == F.lit("credit_card"))
    grouped = cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payment_count"),
        result_money(F.sum("payment_value")).alias("total_value"),
        F.count("payment_value").alias("_valued"),
    )
    return grouped.select(
        "payment_installments",
        "payment_count",
        "total_value",
        exact_mean(F.col("total_value"), F.col("_valued"), total_scale=2).alias("avg_value"),
    ).orderBy("payment_installments")


def installments_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return installments_profile(Tables(spark, root).order_payments)


def installment_mix_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and number of installments: card payments, their total value and mean value.

    Card payments are ``credit_card`` payments, each once per order and
    sequence number.  The buyer's state comes from the order's current
    version and its account (repeated account rows are copies); payments of
    orders or accounts missing from their extracts are left out, and a
    missing state is its own group.  Both joins are one row per key on the
    parent side, so no payment is counted twice.
    """
    buyers = (
        latest_order_versions(orders)
        .select("order_id", "customer_id")
        .join(customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state"), "customer_id")
    )
    cards = distinct_payments(payments).where(F.col("payment_type") == F.lit("credit_card"))
    grouped = (
        cards.select("order_id", "payment_installments", "payment_value")
        .join(buyers, "order_id")
        .groupBy("customer_state", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            result_money(F.sum("payment_value")).alias("total_value"),
            F.count("payment_value").alias("_valued"),
        )
    )
    return grouped.select(
        "customer_state",
        "payment_installments",
        "payment_count",
        "total_value",
        exact_mean(F.col("total_value"), F.col("_valued"), total_scale=2).alias("avg_value"),
    ).orderBy(F.asc_nulls_last("customer_state"), "payment_installments")


def installment_mix_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return installment_mix_by_state(t.order_payments, t.shop_orders, t.shop_customers)


def payment_parts_profile(payments: DataFrame) -> DataFrame:
    """Per number of payment parts of an order: orders, their share, orders using a voucher, and mean paid value.

    Parts are an order's distinct payment sequence numbers (repeated payment
    rows are copies); every order with a payment row counts, whether or not it
    is in the order extract.  The mean is over orders with a non-NULL paid
    value.  Two aggregates: per order (partial before the shuffle on
    ``order_id``), then per part count over one row per order.
    """
    per_order = distinct_payments(payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.max((F.col("payment_type") == F.lit("voucher")).cast("int")).alias("_voucher"),
        F.sum("payment_value").alias("_paid"),
    )
    grouped = per_order.groupBy("parts").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_voucher").alias("voucher_orders"),
        result_money(F.sum("_paid")).alias("_total"),
        F.count("_paid").alias("_valued"),
    )
    return grouped.select(
        F.col("parts").alias("payment_parts"),
        "order_count",
        share_of_total("order_count").alias("order_pct"),
        F.col("voucher_orders").cast("bigint").alias("voucher_orders"),
        exact_mean(F.col("_total"), F.col("_valued"), total_scale=2).alias("avg_paid"),
    ).orderBy("payment_parts")


def payment_parts_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_parts_profile(Tables(spark, root).order_payments)


ORDER_VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def order_value_quantiles(
    orders: DataFrame, payments: DataFrame, quantiles=ORDER_VALUE_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of paid value per current order with a non-NULL payment.

    ``percentile_approx`` returns values found in the data, within ``1/accuracy``
    of the requested rank; it runs as a mergeable sketch per partition.
    """
    current = latest_order_versions(orders).select("order_id")
    paid = (
        distinct_payments(payments)
        .where(F.col("payment_value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
        .join(current, "order_id", "left_semi")
    )
    summary = paid.agg(
        F.percentile_approx(F.col("paid").cast("double"), list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("order_count"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_v").alias("value"))
    return summary.select(F.explode(pairs).alias("_q"), "order_count").select(
        F.col("_q.quantile").alias("quantile"), F.col("_q.value").alias("value"), "order_count"
    )


def order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_value_quantiles(t.shop_orders, t.order_payments)


def sales_cube(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and item value for every combination of category, customer state and purchase month, with all subtotals.

    A subtotal leaves its dimension NULL and sets the dimension's ``all_`` flag,
    which a stored NULL doesn't.  An order has one state and one month but
    may have several categories; one of them is marked, so that orders are counted
    once where categories are totalled.  Lines are summed to the finest cells first,
    and only these are repeated for the eight groupings.
    """
    dimensions = ["category", "customer_state", "order_month"]
    homes = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    placed = current_purchases(orders).join(homes, "customer_id").select("order_id", "customer_state", month_start(F.col("purchased_at")).alias("order_month"))
    per_category = (
        distinct_lines(items)
        .select("order_id", "product_id", "price")
        .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .groupBy("order_id", "category")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_value"))
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    cells = (
        per_category.withColumn("_first", first.cast("int"))
        .join(placed, "order_id")
        .groupBy(*dimensions)
        .agg(F.sum("_lines").alias("_lines"), F.sum("_value").alias("_value"), F.count(F.lit(1)).alias("_orders"), F.sum("_first").alias("_firsts"))
    )
    flags = dict(zip(("all_categories", "all_states", "all_months"), dimensions))
    cube = cells.cube(*dimensions).agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
        *(F.sum(c).alias(c) for c in ("_lines", "_orders", "_firsts", "_value")),
    )
    return cube.where("_lines is not null").select(
        *dimensions,
        *flags,
        F.col("_lines").alias("line_count"),
        F.when(F.col("all_categories"), F.col("_firsts")).otherwise(F.col("_orders")).alias("order_count"),
        result_money(F.col("_value")).alias("items_value"),
    )


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_cube(t.shop_orders, t.shop_customers, t.order_items, t.products)
