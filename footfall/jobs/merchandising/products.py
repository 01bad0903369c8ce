"""Top products by cart adds, and market basket analysis of product pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.operators.baskets import find_frequent_pairs
from footfall.operators.hits import deduplicate_hits
from footfall.operators.joins import join_skewed
from footfall.operators.payloads import expand_json_payload
from footfall.operators.ranking import top_per_group
from footfall.session import staged
from footfall.sources.catalog import Catalog
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir, read_table


def top_carted_products(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS, count: int = 10
) -> DataFrame:
    """Return the top products by cart adds for each root category of the main tree."""
    catalog = Catalog(spark, data_dir)
    cart_adds = expand_json_payload(read_hits(spark, data_dir, days))
    cart_adds = deduplicate_hits(cart_adds, "variant_id", "cart_id")
    products = (
        join_skewed(cart_adds, catalog.variants(), ["variant_id"])
        .groupBy("product_id", "cat_id")
        .agg(F.count("*").alias("adds"), F.count_distinct("cart_id").alias("carts"))
    )
    root_categories = catalog.main_placements().select("cat_id", "root_id").distinct()
    order_by = [F.desc("adds"), "product_id"]
    return top_per_group(
        products.join(root_categories, "cat_id"), ["root_id"], order_by, count
    ).select("root_id", "rank", "product_id", "adds", "carts")


def products_carted_together(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return product pairs that co-occur in at least two carts, with their lift."""
    variants = read_table(spark, data_dir, "carts").selectExpr(
        "id AS basket", "explode(variant_ids) AS variant_id"
    )
    matched_variants = join_skewed(
        variants, Catalog(spark, data_dir).variants(), ["variant_id"]
    )
    items = staged(
        matched_variants.selectExpr("basket", "product_id AS item").distinct(),
        "cart-products",
    )
    cart_count = items.select("basket").distinct().count()
    pairs = find_frequent_pairs(items)
    item_counts = items.groupBy("item").count()
    for side in ("a", "b"):
        side_counts = item_counts.toDF(f"item_{side}", f"carts_{side}")
        pairs = join_skewed(pairs, side_counts, [f"item_{side}"])
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS carts_both",
        "carts_a",
        "carts_b",
        f"double(baskets) * {cart_count} / (double(carts_a) * carts_b) AS lift",
    )
