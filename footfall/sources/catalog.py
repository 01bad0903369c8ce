"""The product catalogue: products, their variants and the two category trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.settings import FRESH_SUPPLY_ROOTS
from footfall.sources.tables import DataDir, read_table


@dataclass
class Catalog:
    """Views of the catalogue tables, each loaded lazily on first use.

    The category tables are joined to each other before being joined to any growing table. There
    are no broadcast hints, so Spark broadcasts a side only after checking its size.
    """

    spark: SparkSession
    data_dir: DataDir
    fresh_roots: Sequence[str] = FRESH_SUPPLY_ROOTS

    @cached_property
    def products(self) -> DataFrame:
        """Products with their `product_id`, `cat_id` and `variant_ids`."""
        products = read_table(self.spark, self.data_dir, "products")
        return products.withColumnsRenamed(
            {"id": "product_id", "category_id": "cat_id"}
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Shop and supply categories, keyed by `cat_id`."""
        return read_table(self.spark, self.data_dir, "categories").withColumnRenamed(
            "id", "cat_id"
        )

    @cached_property
    def tree(self) -> DataFrame:
        """Every placement of a `cat_id` in the shop tree or the supply tree."""
        tree = read_table(self.spark, self.data_dir, "category_tree")
        return tree.withColumnRenamed("category_id", "cat_id")

    def variants(self) -> DataFrame:
        """Return one row per `product_id` and distinct `variant_id`, with its `cat_id`."""
        variant_expr = "explode(array_distinct(variant_ids)) AS variant_id"
        return self.products.selectExpr(variant_expr, "product_id", "cat_id")

    def main_placements(self) -> DataFrame:
        """Return the `cat_id`, `parent_id` and `root_id` of each row of the main shop tree."""
        return self.tree.filter("main = 1").select("cat_id", "parent_id", "root_id")

    def root_categories(self) -> DataFrame:
        """Return the `code` and `cat_id` of the main tree's root categories."""
        roots = self.main_placements().filter("parent_id IS NULL")
        return self.categories.join(roots, "cat_id").select("code", "cat_id")

    def fresh_categories(self) -> DataFrame:
        """Return `cat_id` and `code`, once per supply placement under a grocery `supply_cat`."""
        roots = self.categories.filter(F.col("title_en").isin(*self.fresh_roots))
        supply_categories = self.tree.selectExpr(
            "cat_id AS supply_category_id", "root_id"
        ).join(
            roots.selectExpr("cat_id AS root_id", "title_en AS supply_cat"), "root_id"
        )
        fresh_df = self.categories.join(supply_categories, "supply_category_id")
        return fresh_df.select("cat_id", "code", "supply_cat")

    def fresh_products(self) -> DataFrame:
        """Return grocery products, one row per main tree placement and supply root."""
        categories_in_tree = self.fresh_categories().join(
            self.main_placements(), "cat_id"
        )
        return self.products.join(categories_in_tree, "cat_id").select(
            "product_id", "code", "cat_id", "parent_id", "root_id", "supply_cat"
        )

    def fresh_variants(self, main_tree_only: bool) -> DataFrame:
        """Return distinct `variant_id` and `supply_cat` for grocery categories found in a tree."""
        placements = self.main_placements() if main_tree_only else self.tree
        categories_in_tree = self.fresh_categories().join(
            placements, "cat_id", "left_semi"
        )
        return (
            self.variants()
            .join(categories_in_tree, "cat_id")
            .select("variant_id", "supply_cat")
            .distinct()
        )
