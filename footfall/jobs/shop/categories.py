"""Extracts of the product catalog and its category tree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.graphs import transitive_closure
from footfall.settings import FRESH_SUPPLY_ROOTS
from footfall.sources.catalog import Catalog
from footfall.sources.tables import DataDir


def fresh_catalog(
    spark: SparkSession,
    data_dir: DataDir,
    supply_roots: Sequence[str] = FRESH_SUPPLY_ROOTS,
) -> DataFrame:
    """Return grocery products with their category, its main tree position and its supply root."""
    return Catalog(spark, data_dir, supply_roots).fresh_products()


def root_categories(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the root categories of the main shop tree."""
    return Catalog(spark, data_dir).root_categories()


def category_ancestors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each category's ancestors in the main tree at any depth, tolerating cycles."""
    placements = Catalog(spark, data_dir).main_placements()
    paths = transitive_closure(
        placements.selectExpr("cat_id AS node", "parent_id AS target")
    )
    roots = placements.filter("parent_id IS NULL").selectExpr(
        "cat_id AS target", "true AS is_root"
    )
    return paths.join(roots.distinct(), "target", "left").selectExpr(
        "node AS category_id",
        "target AS ancestor_id",
        "distance",
        "is_root IS TRUE AS is_root",
    )
