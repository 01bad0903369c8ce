"""Personalized item-to-item recommendations based on consecutive product views.

Each product has a candidate list of other products, scored by popularity plus how often the two are
viewed consecutively in a session. A global list, used for every visitor, is scored by popularity
alone. A product's score for a visitor is its maximum over the global list and the lists of the
products they have seen.

For a visitor who has seen n products, the first n + k entries of a list include k unseen ones, and
no later entry can outscore them. Reading only that prefix therefore gives the exact top k.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ONE_DAY, DateRange
from footfall.operators.hits import VISITOR_KEY, deduplicate_hits
from footfall.operators.joins import join_skewed, join_salting_hot_keys
from footfall.operators.ranking import number_rows, top_per_group
from footfall.operators.sessions import SESSION_GAP
from footfall.operators.shaping import union_by_name
from footfall.operators.slots import with_previous_value
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import staged
from footfall.settings import HELD_OUT_DAYS
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Smoothing pseudo-count that reduces the confidence of rules with low support.
_PRIOR_TRANSITIONS = 2

# Key of the global popularity list. All other lists are keyed by product id.
_POPULAR_LIST_KEY = "popular"


def extract_product_transitions(product_hits: DataFrame) -> DataFrame:
    """Return each in-session transition from product `a` to another product `b`, with `user_id`."""
    product_view = F.struct("ts", "product_id").alias("shown")
    deduped_hits = deduplicate_hits(product_hits, *VISITOR_KEY, "ts", product_view)
    return (
        with_previous_value(deduped_hits, VISITOR_KEY, ["ts", "hit_id"], "shown")
        .filter(F.col("ts") <= F.col("previous.ts") + F.lit(SESSION_GAP))
        .selectExpr("user_id", "previous.product_id AS a", "shown.product_id AS b")
        .filter("a != b")
    )


def mine_association_rules(product_hits: DataFrame) -> DataFrame:
    """Compute the smoothed `confidence` of each association rule `seen` -> `product_id`."""
    pair_counts = (
        extract_product_transitions(product_hits)
        .selectExpr("user_id", "stack(2, a, b, b, a) AS (seen, product_id)")
        .groupBy("seen", "product_id")
        .agg(F.count_distinct("user_id").alias("visitors"))
    )
    totals = pair_counts.groupBy("seen").agg(F.sum("visitors").alias("total"))
    return join_skewed(pair_counts, totals, ["seen"]).selectExpr(
        "seen", "product_id", f"visitors / (total + {_PRIOR_TRANSITIONS}) AS confidence"
    )


def _build_ranked_lists(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `product_id` and `score` entries of each `list`, with a global `row_no`."""
    product_lists = join_skewed(rules, products, ["product_id"]).selectExpr(
        "string(seen) AS list", "product_id", "popularity + confidence AS score"
    )
    popular_list = products.selectExpr(
        f"'{_POPULAR_LIST_KEY}' AS list", "product_id", "popularity AS score"
    )
    return number_rows(
        product_lists.union(popular_list), ["list", F.desc("score"), "product_id"]
    )


def recommend(hits: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unseen products for each visitor with at least one product hit."""
    product_hits = hits.filter("product_id IS NOT NULL")
    seen = staged(product_hits.select("user_id", "product_id").distinct(), "seen")
    visitors = seen.groupBy("user_id").agg(F.count("*").alias("products_seen"))
    popularity = F.count("*") / max(visitors.count(), 1)
    products = seen.groupBy("product_id").agg(popularity.alias("popularity"))
    ranked_lists = _build_ranked_lists(mine_association_rules(product_hits), products)

    seen_with_counts = join_skewed(seen, visitors, ["user_id"])
    visitor_lists = union_by_name([seen_with_counts, visitors]).selectExpr(
        "user_id",
        "products_seen",
        f"coalesce(string(product_id), '{_POPULAR_LIST_KEY}') AS list",
    )
    list_bounds = ranked_lists.groupBy("list").agg(
        F.expr("min(row_no) head"), F.expr("max(row_no) tail")
    )
    row_range = f"sequence(head, least(tail, head + products_seen + {count - 1}))"
    candidates = join_salting_hot_keys(
        visitor_lists, list_bounds, "list", "user_id"
    ).selectExpr("user_id", f"explode({row_range}) AS row_no")
    keys = ["user_id", "product_id"]
    scored = (
        join_salting_hot_keys(
            staged(candidates, "wanted"), ranked_lists, "row_no", "user_id"
        )
        .groupBy(*keys)
        .agg(F.max("score").alias("score"))
        .join(seen, keys, "left_anti")
    )
    top_products = top_per_group(
        scored, ["user_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("user_id", "rank", "product_id", "score")


def carousel_recommendations(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    cutoff: dt.date | None = None,
    count: int = 10,
) -> DataFrame:
    """Recommend unseen products to each visitor, based on hits before `cutoff`."""
    cutoff = cutoff or run.days_ago(HELD_OUT_DAYS)
    return recommend(
        read_hits(spark, data_dir, DateRange(last=cutoff - ONE_DAY)), count
    )
