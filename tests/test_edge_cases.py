"""Edge cases of dates, rounding, ordering and empty input (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from agora.functions.dates import parse_time, seconds_since_1970, weekday_name, weekday_number, whole_days
from agora.plans import customers, delivery, orders, sales, sellers
from tests.fixtures import frame


def _order(oid, bought, arrived, due="2018-02-01 00:00:00", status="delivered", cid=1):
    return {
        "order_id": oid,
        "customer_id": cid,
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": arrived,
        "order_estimated_delivery_date": due,
    }


def test_parse_time_accepts_only_exact_real_times(spark):
    texts = [
        ("2017-02-28 23:59:59", True),
        ("2017-02-30 10:00:00", False),
        ("2017-02-28 24:00:00", False),
        (" 2017-02-28 23:59:59", False),
        ("2017-02-28 23:59:59 ", False),
        ("2017-2-28 23:59:59", False),
        ("28/02/2017 10:00", False),
        ("2017-02-28T10:00:00", False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame(texts, "s string, ok boolean")
    got = df.select("ok", parse_time(F.col("s")).isNotNull().alias("parsed")).collect()
    assert all(r.ok == r.parsed for r in got)


def test_late_flag_compares_texts(spark):
    rows = [
        _order(1, None, "2018-01-15 00:00:00", "2018-01-15 00:00:00"),
        _order(2, None, "", "2018-01-15 00:00:00"),
        _order(3, None, "2018-01-15 00:00:01", "2018-01-15 00:00:00"),
        _order(4, None, None, "2018-01-15 00:00:00"),
    ]
    got = {r.order_id: r.is_late for r in orders.late_flag_per_order(frame(spark, "shop_orders", rows)).collect()}
    assert got == {1: False, 2: False, 3: True, 4: None}


def test_late_summary_null_estimate_counts_only_in_total(spark):
    rows = [_order(1, None, "2018-01-15 00:00:00", None), _order(2, None, "2018-01-15 00:00:00", "")]
    got = delivery.late_delivery_summary(frame(spark, "shop_orders", rows)).collect()[0]
    assert tuple(got) == (1, 0, 2, D("50.00"))


def test_empty_input(spark):
    empty = frame(spark, "shop_orders", [])
    assert tuple(delivery.late_delivery_summary(empty).collect()[0]) == (0, 0, 0, None)
    assert sales.order_status_mix(empty).count() == 0
    assert sales.monthly_order_volume(empty).count() == 0


@pytest.mark.parametrize(
    "days,band",
    [(-1, "01"), (7, "01"), (8, "02"), (14, "02"), (15, "03"), (20, "03"), (21, "04")],
)
def test_delivery_bands(spark, days, band):
    start = dt.datetime(2018, 1, 10, 12)
    end = (start + dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
    start = start.strftime("%Y-%m-%d %H:%M:%S")
    df = frame(spark, "shop_orders", [_order(1, start, end)])
    got = orders.delivery_band_per_order(df).first()
    assert got.delivery_days == days and got.delivery_band.startswith(band)


def test_whole_days_truncate_toward_zero(spark):
    pairs = [
        ("2018-01-01 10:00:00", "2018-01-09 09:00:00", 7),
        ("2018-01-09 09:00:00", "2018-01-01 10:00:00", -7),
        ("2017-01-01 00:00:00", "2018-01-08 00:00:00", 372),
        ("2018-01-01 10:00:00", "2018-01-01 09:00:00", 0),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, days int")
    got = df.select("days", whole_days(parse_time(F.col("a")), parse_time(F.col("b"))).alias("d")).collect()
    assert all(r.days == r.d for r in got)


def test_no_daylight_saving_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = frame(spark, "shop_orders", [_order(1, "2017-10-15 00:30:00", "2017-10-16 01:00:00")])
        assert orders.delivery_days_per_order(df).first().delivery_days == 1
        assert sales.monthly_order_volume(df).first().order_month.isoformat() == "2017-10-01"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_weekdays_from_sunday(spark):
    days = [(f"2018-01-{d:02d} 12:00:00",) for d in range(7, 14)]
    df = spark.createDataFrame(days, "s string").select(parse_time(F.col("s")).alias("t"))
    got = df.select(weekday_number(F.col("t")).alias("n"), weekday_name(F.col("t")).alias("name")).collect()
    assert [r.n for r in got] == list(range(7))
    assert all(len(r.name) == 9 for r in got)
    assert got[0].name == "Sunday   " and got[3].name == "Wednesday"


def test_money_is_exact(spark):
    pays = [
        {"order_id": 1, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 1.00},
        {"order_id": 2, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 1.01},
    ]
    got = sales.payment_method_mix(frame(spark, "order_payments", pays)).first()
    assert got.revenue == D("2.01") and got.avg_order_value == D("1.01")


def test_mean_is_rounded_once(spark):
    lines = [{"order_id": i, "order_item_id": 1, "seller_id": 1, "price": 0.01} for i in range(10000)]
    lines += [{"order_id": 20000 + i, "order_item_id": 1, "seller_id": 1, "price": 0.0} for i in range(10001)]
    got = sellers.avg_item_price_by_seller(frame(spark, "order_items", lines)).first()
    assert got.item_count == 20001 and got.avg_price == D("0.00")


def test_percent_is_exact(spark):
    rows = [_order(i, None, None, status="delivered" if i else "canceled") for i in range(32)]
    got = {r.status: r.order_pct for r in sales.order_status_mix(frame(spark, "shop_orders", rows)).collect()}
    assert got["canceled"] == D("3.13")


def test_null_revenue_ranks_first_and_ties_go_to_smaller_ids(spark):
    orders_ = frame(spark, "shop_orders", [_order(i, None, None) for i in range(1, 8)])
    lines = [{"order_id": i, "order_item_id": 1, "seller_id": 500 + i, "price": 1.0} for i in range(1, 8)]
    pays = [{"order_id": i, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 10.0} for i in range(1, 7)]
    pays.append({"order_id": 7, "payment_sequential": 1, "payment_type": "boleto", "payment_value": None})
    reviews = frame(spark, "order_reviews", [])
    got = sellers.top_sellers_with_scores(
        frame(spark, "order_items", lines), frame(spark, "order_payments", pays), orders_, reviews
    ).collect()
    assert [r.seller_id for r in got] == [507, 501, 502, 503, 504]
    assert got[0].revenue is None and got[1].avg_score is None


def test_orders_missing_from_orders_count_only_where_orders_are_not_read(spark):
    orders_ = frame(spark, "shop_orders", [])
    lines = frame(spark, "order_items", [{"order_id": 9, "order_item_id": 1, "seller_id": 1, "product_id": 1, "price": 5.0}])
    pays = frame(spark, "order_payments", [{"order_id": 9, "payment_sequential": 1, "payment_type": "boleto", "payment_value": 5.0}])
    assert sales.payment_method_mix(pays).count() == 1
    assert customers.basket_size_profile(lines, pays).count() == 1
    assert sellers.revenue_by_seller_state(lines, frame(spark, "sellers", [{"seller_id": 1, "seller_state": "SP"}]), pays, orders_).count() == 0


def test_review_backlog_counts_the_seventh_day_as_answered(spark):
    from agora.plans.reviews import review_answer_backlog

    day = "2018-03-01 00:00:00"
    rows = [
        {"review_id": 1, "order_id": 1, "review_creation_date": day, "review_answer_timestamp": "2018-03-08 00:00:00"},
        {"review_id": 2, "order_id": 2, "review_creation_date": day, "review_answer_timestamp": "2018-03-08 00:00:01"},
        {"review_id": 3, "order_id": 3, "review_creation_date": day, "review_answer_timestamp": None},
        # Two versions of one survey: the answered one is the latest and clears it.
        {"review_id": 4, "order_id": 4, "review_creation_date": day, "review_answer_timestamp": None},
        {"review_id": 4, "order_id": 4, "review_creation_date": day, "review_answer_timestamp": "2018-03-02 10:00:00"},
        {"review_id": 5, "order_id": 5, "review_creation_date": "01/03/2018", "review_answer_timestamp": None},
    ]
    got = review_answer_backlog(frame(spark, "order_reviews", rows)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2018, 3, 1), 4, 2, D("50.00"))]


def test_handover_needs_a_valid_carrier_time(spark):
    order_rows = [
        {**_order(1, "2018-01-01 10:00:00", None, status="shipped"), "order_delivered_carrier_date": "2018-01-03 10:00:00"},
        {**_order(2, "2018-01-01 10:00:00", None, status="shipped"), "order_delivered_carrier_date": ""},
    ]
    line_rows = [
        {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 9, "shipping_limit_date": "2018-01-03 10:00:00", "price": 1.0, "freight_value": 0.0},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "shipping_limit_date": "2018-01-03 09:59:59", "price": 1.0, "freight_value": 0.0},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "shipping_limit_date": "2018-01-03 09:59:59", "price": 1.0, "freight_value": 0.0},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 9, "shipping_limit_date": "2018-01-03 10:00:00", "price": 1.0, "freight_value": 0.0},
        {"order_id": 3, "order_item_id": 1, "product_id": 1, "seller_id": 9, "shipping_limit_date": "2018-01-03 10:00:00", "price": 1.0, "freight_value": 0.0},
    ]
    got = sellers.seller_on_time_handover(frame(spark, "order_items", line_rows), frame(spark, "shop_orders", order_rows)).collect()
    assert [tuple(r) for r in got] == [(9, 2, 1, D("50.00"))]


def test_payment_parts_count_copies_once(spark):
    def pay(oid, seq, kind, value):
        return {"order_id": oid, "payment_sequential": seq, "payment_type": kind, "payment_installments": 1, "payment_value": value}

    rows = [
        pay(1, 1, "voucher", 10.0), pay(1, 2, "credit_card", 20.5), pay(1, 2, "credit_card", 20.5),
        pay(2, 1, "boleto", 5.0),
        pay(3, 1, "credit_card", None),
    ]
    got = [tuple(r) for r in sales.payment_parts_profile(frame(spark, "order_payments", rows)).collect()]
    assert got == [(1, 2, D("66.67"), 0, D("5.00")), (2, 1, D("33.33"), 1, D("30.50"))]


def test_handling_days_truncate_toward_zero(spark):
    order_rows = [
        {**_order(1, "2018-01-01 10:00:00", None, status="shipped"), "order_approved_at": "2018-01-01 10:00:00", "order_delivered_carrier_date": "2018-01-03 09:59:59"},
        {**_order(2, "2018-01-01 10:00:00", None, status="shipped"), "order_approved_at": "2018-01-05 10:00:00", "order_delivered_carrier_date": "2018-01-03 10:00:00"},
    ]
    line = {"order_item_id": 1, "product_id": 1, "shipping_limit_date": "2018-01-09 00:00:00", "price": 1.0, "freight_value": 0.0}
    line_rows = [{**line, "order_id": 1, "seller_id": 9}, {**line, "order_id": 2, "seller_id": 9}, {**line, "order_id": 2, "seller_id": 8}]
    seller_rows = [
        {"seller_id": 9, "seller_zip_code_prefix": "01000", "seller_city": "x", "seller_state": "SP"},
        {"seller_id": 8, "seller_zip_code_prefix": "01000", "seller_city": "x", "seller_state": "RJ"},
    ]
    got = sellers.seller_handling_time_by_state(
        frame(spark, "order_items", line_rows), frame(spark, "sellers", seller_rows), frame(spark, "shop_orders", order_rows)
    ).collect()
    assert [tuple(r) for r in got] == [("SP", 2, D("-0.50"), 1), ("RJ", 1, D("-2.00"), -2)]


def test_cancellation_reads_the_current_status(spark):
    order_rows = [
        _order(1, "2018-01-01 10:00:00", None, status="shipped"),
        _order(1, "2018-01-01 10:00:00", None, status=" Canceled "),
        _order(2, "2018-01-01 10:00:00", "2018-01-05 10:00:00"),
    ]
    line = {"order_item_id": 1, "product_id": 1, "shipping_limit_date": "2018-01-03 00:00:00", "price": 1.0, "freight_value": 0.0}
    line_rows = [{**line, "order_id": 1, "seller_id": 9}, {**line, "order_id": 1, "order_item_id": 2, "seller_id": 9}, {**line, "order_id": 2, "seller_id": 9}]
    got = sellers.seller_cancellation_rate(frame(spark, "order_items", line_rows), frame(spark, "shop_orders", order_rows)).collect()
    assert [tuple(r) for r in got] == [(9, 2, 1, D("50.00"))]


def test_review_trend_counts_a_survey_once_per_category(spark):
    from agora.plans.reviews import category_review_score_trend

    reviews = [{"review_id": 1, "order_id": 1, "review_score": 4, "review_creation_date": "2018-03-09 00:00:00"}]
    line = {"order_id": 1, "seller_id": 9, "shipping_limit_date": "2018-03-01 00:00:00", "price": 1.0, "freight_value": 0.0}
    lines = [{**line, "order_item_id": 1, "product_id": 1}, {**line, "order_item_id": 2, "product_id": 2}, {**line, "order_item_id": 3, "product_id": 3}]
    products = [
        {"product_id": 1, "product_category_name": "toys"},
        {"product_id": 2, "product_category_name": "toys"},
        {"product_id": 3, "product_category_name": "garden"},
    ]
    got = category_review_score_trend(
        frame(spark, "order_reviews", reviews), frame(spark, "order_items", lines), frame(spark, "products", products)
    ).collect()
    month = dt.date(2018, 3, 1)
    assert [tuple(r) for r in got] == [("garden", month, 1, D("4.00")), ("toys", month, 1, D("4.00"))]


def test_seconds_read_each_text_once(spark):
    expected = {
        "2018-11-04 00:30:00": 1541291400,
        "1969-12-31 23:59:58.5": -2,
        "0000-01-01 00:00:01": -62167219199,
        "9999-12-31 23:59:59": 253402300799,
        "": None,
        None: None,
    }
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.s for r in texts.select("text", seconds_since_1970(F.col("text").try_cast("timestamp_ntz")).alias("s")).collect()} == expected
    plan = texts.select(seconds_since_1970(parse_time(F.col("text"))).alias("s"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1
