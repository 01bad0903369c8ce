"""Exact co-occurrence counts of frequent item pairs, robust to very large baskets.

Pair generation is quadratic in basket size, so items that occur only once are pruned and pairs are
only enumerated between fixed-size blocks. A small basket is a single block. Items that appear in
exactly the same large baskets are interchangeable and share a signature (the `kind` column). Large
baskets are paired by signature, and only for signatures that span two or more baskets;
single-basket signatures are resolved with a lookup join. A pair's total is its small-basket count
(`ordinary`) plus the large-basket count of its signatures (`outsize`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed, join_salted
from footfall.operators.shaping import union_by_name, sum_by
from footfall.session import staged

MAX_SMALL_BASKET_SIZE = 256


def find_frequent_pairs(
    items: DataFrame, block_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur at least twice, with their `baskets` count.

    `items` must contain distinct (`basket`, `item`) rows. `block_size` is also the maximum size of
    a small basket, and does not affect the result.
    """
    frequent_items = items.groupBy("item").count().filter("count > 1")
    items = staged(
        _with_basket_sizes(join_skewed(items, frequent_items, ["item"], "left_semi")),
        "items",
    )
    is_small = F.col("size") <= block_size

    large_basket_items = items.filter(~is_small)
    signatures = staged(_compute_item_signatures(large_basket_items), "kinds")
    basket_signatures = (
        join_skewed(large_basket_items, signatures, ["item"])
        .select("basket", "kind")
        .distinct()
    )
    multi_basket_signatures = basket_signatures.filter("kind.sole_basket IS NULL")
    signature_pairs = staged(
        _count_signature_pairs(multi_basket_signatures, block_size), "kind-pairs"
    )

    candidates = union_by_name(
        [
            _count_small_basket_pairs(items.filter(is_small)),
            _expand_to_item_pairs(signature_pairs, signatures),
        ]
    )
    pairs = sum_by(candidates, ["item_a", "item_b"], ["ordinary"])
    for side in ("a", "b"):
        side_signatures = signatures.toDF(f"item_{side}", f"kind_{side}")
        pairs = join_skewed(pairs, side_signatures, [f"item_{side}"], "left")
    lookup_keys = {
        "basket": F.expr("coalesce(kind_a.sole_basket, kind_b.sole_basket)"),
        "kind": F.expr("if(kind_a.sole_basket IS NULL, kind_a, kind_b)"),
    }
    pairs = join_skewed(
        pairs, signature_pairs, ["kind_a", "kind_b"], "left"
    ).withColumns(lookup_keys)
    return (
        join_skewed(
            pairs,
            basket_signatures.withColumn("once", F.lit(1)),
            list(lookup_keys),
            "left",
        )
        .selectExpr(
            "item_a", "item_b", "ordinary + coalesce(outsize, once, 0) AS baskets"
        )
        .filter("baskets > 1")
    )


def _with_basket_sizes(df: DataFrame) -> DataFrame:
    sizes = df.groupBy("basket").agg(F.count("*").alias("size"))
    return join_skewed(df, sizes, ["basket"])


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Emit partial pair counts (`ordinary`) for small baskets, expanding identical baskets once."""
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        baskets.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("ordinary"))
        .selectExpr("ordinary", "items", "posexplode(items) AS (at, item_a)")
        .selectExpr(
            "ordinary", "item_a", "explode(slice(items, at + 2, size(items))) AS item_b"
        )
    )


def _compute_item_signatures(large_basket_items: DataFrame) -> DataFrame:
    """Compute each item's signature (`kind`): a 128-bit hash of its baskets, plus any `sole_basket`."""
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(name), "basket")).alias(name)
        for name in ("low", "high")
    )
    sole_basket = F.expr("if(count(*) = 1, min(basket), NULL) AS sole_basket")
    return large_basket_items.groupBy("item").agg(
        F.struct(*hash_parts, sole_basket).alias("kind")
    )


def _count_signature_pairs(basket_signatures: DataFrame, block_size: int) -> DataFrame:
    """Count the large baskets (`outsize`) containing both `kind_a` and `kind_b`, which may be equal."""
    blocks = (
        _with_basket_sizes(basket_signatures)
        .withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy("basket", "blocks", F.expr("pmod(xxhash64(kind), blocks) AS block"))
        .agg(F.collect_list("kind").alias("kinds"))
    )
    replicated_blocks = blocks.selectExpr(
        "basket", "kinds AS met", "explode(sequence(0, blocks - 1)) block"
    )
    return (
        join_skewed(replicated_blocks, blocks, ["basket", "block"])
        .selectExpr("explode(kinds) AS kind_a", "met")
        .selectExpr("kind_a", "explode(met) AS kind_b")
        .groupBy("kind_a", "kind_b")
        .agg(F.count("*").alias("outsize"))
    )


def _expand_to_item_pairs(
    signature_pairs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Expand signature pairs found in two or more large baskets to item pairs, all of them frequent."""
    left_items = signature_pairs.filter("outsize > 1").join(
        signatures.toDF("item_a", "kind_a"), "kind_a"
    )
    pairs = join_salted(
        left_items.select("item_a", "kind_b"),
        signatures.toDF("item_b", "kind_b"),
        "kind_b",
    )
    return pairs.filter("item_a < item_b").select("item_a", "item_b")
