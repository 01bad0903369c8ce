"""Order and payment jobs. Source timestamps are already in the shop's local time."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange, wall_clock
from footfall.functions.jalali import from_jalali, parse_jalali_parts
from footfall.functions.numbers import to_money
from footfall.operators.hits import IS_PURCHASE, deduplicate_hits
from footfall.operators.joins import join_skewed
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.settings import FRESH_WAREHOUSE_IDS
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir, read_table

CANCELLED_STATUSES = ("canceled", "canceled_system")


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have a non-null status and were not cancelled."""
    return orders.filter(~F.col("status").isin(*CANCELLED_STATUSES))


def count_prior_orders(orders: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Count the valid orders placed before `cutoff_date` per `user_id`, as `cnt`."""
    prior_orders = filter_valid_orders(orders).filter(
        F.col("created_at") < wall_clock(cutoff_date)
    )
    return prior_orders.groupBy("user_id").agg(F.count("*").alias("cnt"))


def look_up_orders(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the buyer, status and platform of orders matching an `order_id` in `order_ids`."""
    order_details = orders.selectExpr(
        "id AS order_id", "user_id", "status", "source AS platform"
    )
    return order_details.join(
        order_ids.select("order_id").distinct(), "order_id", "left_semi"
    )


def prior_order_counts(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Count each customer's valid orders placed before the run date."""
    return count_prior_orders(read_table(spark, data_dir, "shop_orders"), run.date)


def order_status_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the current status and platform of every order with a payment attempt."""
    orders = read_table(spark, data_dir, "shop_orders")
    return look_up_orders(orders, read_table(spark, data_dir, "payments"))


def resolve_jalali_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert each order's manually entered Jalali delivery date to Gregorian; null if invalid."""
    date_parts = parse_jalali_parts("delivery_jalali")
    orders = read_table(spark, data_dir, "shop_orders").withColumns(date_parts)
    return orders.select(
        F.col("id").alias("order_id"),
        "delivery_jalali",
        from_jalali(*date_parts).alias("delivery_date"),
    )


def daily_payments(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    warehouse_ids: Sequence[int] = FRESH_WAREHOUSE_IDS,
) -> DataFrame:
    """Return daily payments of any status for orders that ship from a grocery warehouse."""
    payments = (
        read_table(spark, data_dir, "payments")
        .filter(days.holds_wall_clock("created_at"))
        .selectExpr(
            "date(created_at) AS date", "user_id", "order_id", "status AS payment_stat"
        )
        .distinct()
    )
    shipments = read_table(spark, data_dir, "shop_orders").selectExpr(
        "id AS order_id",
        "source AS platform",
        "explode(array_distinct(warehouse_ids)) AS warehouse_id",
    )
    grocery_shipments = shipments.filter(F.col("warehouse_id").isin(*warehouse_ids))
    return payments.join(grocery_shipments, "order_id").select(
        *payments.columns, "platform", "warehouse_id"
    )


def new_and_returning_buyers(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Count daily new and returning grocery buyers.

    A buyer is returning if they placed a valid order before the payment date.
    """
    first_orders = (
        filter_valid_orders(read_table(spark, data_dir, "shop_orders"))
        .groupBy("user_id")
        .agg(F.expr("date(min(created_at)) AS customer_since"))
    )
    group_keys = ["date", "platform", "warehouse_id"]
    payments = daily_payments(spark, data_dir, days).filter("user_id IS NOT NULL")
    buyer_counts = (
        join_skewed(payments, first_orders, ["user_id"], "left")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("count(DISTINCT user_id) AS buyers"),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE customer_since < date) AS known"
            ),
        )
    )
    return buyer_counts.selectExpr(
        *group_keys,
        "orders",
        "buyers",
        "buyers - known AS new_buyers",
        "known AS returning_buyers",
    )


def tracked_vs_booked_orders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile tracked purchase hits against the orders booked by the shop."""
    purchases = read_hits(spark, data_dir).filter(
        f"{IS_PURCHASE} AND transaction_id IS NOT NULL"
    )
    tracked = (
        deduplicate_hits(purchases, "transaction_id", "date", "product_id", "revenue")
        .groupBy(F.col("transaction_id").alias("order_id"))
        .agg(
            F.min("date").alias("tracked_date"),
            F.count("*").alias("purchase_hits"),
            F.count_distinct("product_id").alias("tracked_products"),
            to_money(F.sum("revenue")).alias("tracked_revenue"),
        )
    )
    booked = read_table(spark, data_dir, "shop_orders").selectExpr(
        "id AS order_id", "date(created_at) AS booked_date", "status"
    )
    match_kind = """
        CASE WHEN booked_date IS NULL THEN 'tracked_only'
             WHEN tracked_date IS NULL THEN 'booked_only'
             ELSE 'both' END AS match_kind
    """
    return tracked.join(booked, "order_id", "full").selectExpr(
        "order_id", match_kind, *tracked.columns[1:], *booked.columns[1:]
    )
