"""Grocery carts and their conversion funnel through shipment selection and payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.shop.orders import daily_payments
from footfall.operators.joins import join_skewed
from footfall.operators.shaping import derive_rates
from footfall.settings import FRESH_CITY_IDS, FRESH_SUPPLY_ROOTS, FRESH_WAREHOUSE_IDS
from footfall.sources.catalog import Catalog
from footfall.sources.tables import DataDir, read_table


def _read_carts(spark: SparkSession, data_dir: DataDir, days: DateRange) -> DataFrame:
    return (
        read_table(spark, data_dir, "carts")
        .filter(days.holds_wall_clock("created_at"))
        .withColumn("date", F.to_date("created_at"))
        .withColumnsRenamed(
            {"id": "cart_id", "status": "cart_stat", "source": "platform"}
        )
    )


def same_day_cart_shipments(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    warehouses: Sequence[int] = FRESH_WAREHOUSE_IDS,
) -> DataFrame:
    """Return grocery shipments, active or not, created on the same day as their cart."""
    return (
        _read_carts(spark, data_dir, days)
        .withColumn("shipment", F.explode("shipments"))
        .filter(F.col("shipment.warehouse_id").isin(*warehouses))
        .filter("date(shipment.created_at) = date")
        .select(
            "date",
            "user_id",
            "cart_id",
            "cart_stat",
            "platform",
            "shipment.warehouse_id",
            "shipment.active",
        )
    )


def fresh_carts(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    supply_roots: Sequence[str] = FRESH_SUPPLY_ROOTS,
    cities: Sequence[int] = FRESH_CITY_IDS,
) -> DataFrame:
    """Return grocery carts of users with an address in `cities`, per city and supply root."""
    cart_columns = ["date", "cart_id", "user_id", "cart_stat", "platform"]
    addresses = read_table(spark, data_dir, "user_addresses").filter(
        F.col("city_id").isin(*cities)
    )
    grocery_variants = Catalog(spark, data_dir, supply_roots).fresh_variants(
        main_tree_only=False
    )
    carts = _read_carts(spark, data_dir, days)
    deliverable_carts = join_skewed(carts, addresses.distinct(), ["user_id"])
    items = deliverable_carts.select(
        *cart_columns, "city_id", F.explode("variant_ids").alias("variant_id")
    )
    return (
        join_skewed(items, grocery_variants, ["variant_id"])
        .selectExpr(*cart_columns, "city_id", "supply_cat AS title_en")
        .distinct()
    )


def fresh_cart_conversion(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Compute the daily user funnel from grocery cart to shipment selection to payment, by city."""
    carts_with_shipment = same_day_cart_shipments(spark, data_dir, days).selectExpr(
        "cart_id", "true AS ships"
    )
    cart_users = (
        fresh_carts(spark, data_dir, days)
        .select("cart_id", "date", "city_id", "user_id")
        .distinct()
        .join(carts_with_shipment.distinct(), "cart_id", "left")
        .groupBy("date", "city_id", "user_id")
        .agg(F.count("*").alias("carts"), F.bool_or("ships").alias("ships"))
    )
    successful_payments = daily_payments(spark, data_dir, days).filter(
        "payment_stat = 'paid'"
    )
    paying_users = successful_payments.selectExpr(
        "date", "user_id", "true AS pays"
    ).distinct()
    funnel = (
        cart_users.join(paying_users, ["date", "user_id"], "left")
        .groupBy("date", "city_id")
        .agg(
            F.expr("sum(carts) AS carts"),
            F.expr("count(*) AS cart_users"),
            F.expr("count_if(ships) AS shipment_users"),
            F.expr("count_if(ships AND pays) AS paying_users"),
        )
    )
    return derive_rates(funnel, {"conversion": ("paying_users", "cart_users")})
