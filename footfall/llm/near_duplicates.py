"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that share an LSH
bucket are candidates. Buckets are never expanded into all pairs, since a connected component needs
only enough edges to span it:

1. Each member is compared with the bucket's most central member, the pivot. This resolves a cluster
   of near duplicates of any size in a linear number of comparisons.
2. If many members remain unmatched, they may be pages generated from one template. A page is
   distinctive if so many of its shingles are rare among them that it can match another distinctive
   page only by sharing a rare shingle. Those pairs are generated only here, from an inverted index
   of rare shingles.
3. Outliers (members outside the bucket's largest component) are compared with all other members in
   tiles of bounded size. Parity bitmaps prune most pairs with no false negatives, and the best
   remaining candidate is verified.
4. For members still in different components, every pair that the bitmaps cannot prune is verified.

The resulting components are the same as those from an all-pairs comparison within every bucket.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import staged_bulk, utf8
from footfall.llm.minhash import ParityTable, SimilarityConfig
from footfall.llm.tasks import map_tuples, row_udf
from footfall.operators.graphs import connected_components
from footfall.operators.joins import semi_join_ids, join_skewed
from footfall.session import staged

DEFAULT_BLOCK_SIZE = 512
# Block size divided by this is the upper limit for a small outlier count and for the document
# frequency of a rare shingle.
_SMALL_BUCKET_DIVISOR = 8


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the row's connected component, and that document is the one
    kept. Texts that are null or have no words never match. Rows with a null id never match either:
    they are kept, with a null component. Rows that share an id count as one document, which matches
    if any of its texts does. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"), utf8().alias("text")
    )
    sketch_udf = row_udf(
        similarity.sketch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketches = texts.select(
        F.col("node").alias("doc_id"), sketch_udf("text").alias("sketch")
    )
    sketches = staged(sketches.select("doc_id", "sketch.*"), "sketches")
    by_digest = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest"
    )
    nodes = by_digest.agg(
        F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets")
    )

    components = _find_linked_components(
        _find_candidate_buckets(nodes), texts, similarity, block_members
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    node_labels = join_skewed(components, min_ids, ["component"])
    digest_labels = nodes.join(node_labels, "node", "left").selectExpr(
        "digest", "nvl(least, node) AS least"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return (
        join_skewed(sketches, digest_labels, ["digest"], "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per `group_near_duplicates` cluster, preserving all columns.

    If several rows share a kept id, one is retained per distinct text. Rows with a null id are all
    retained.
    """
    clusters = group_near_duplicates(docs, similarity)
    kept_id_counts = staged(clusters.filter("kept").groupBy("doc_id").count(), "kept")
    unique_id_docs, repeated_id_docs = (
        semi_join_ids(docs, kept_id_counts.filter(predicate).select("doc_id")).select(
            docs["*"]
        )
        for predicate in ("count = 1", "count > 1")
    )
    null_id_docs = docs.filter(F.col("doc_id").isNull())
    return unique_id_docs.union(
        repeated_id_docs.dropDuplicates(["doc_id", "text"])
    ).union(null_id_docs)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every `bucket` with multiple members, along with the bucket's `pivot`.

    The pivot is the member with the most LSH collisions across all its bands. Among edited copies,
    that is the original or a text close to it, so most of their buckets share the same pivot.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = staged(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = staged(entries.join(bucket_sizes, "bucket"), "members")
    centrality = members.groupBy("node").agg(F.sum("count").alias("mates"))
    pivot = F.max(F.struct("mates", "node")).alias("pivot")
    pivots = members.join(centrality, "node").groupBy("bucket").agg(pivot)
    return staged(join_skewed(members.drop("count"), pivots, ["bucket"]), "pivots")


def _find_linked_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one verified edge."""
    candidate_texts = semi_join_ids(
        texts, staged(members.select("node").distinct(), "candidates")
    ).distinct()
    parity = row_udf(similarity.parity, "size bigint, bitmap binary")("text").alias(
        "parity"
    )
    texts = staged_bulk(
        candidate_texts.select("*", parity).select("node", "text", "parity.*"), "texts"
    )

    non_pivots = members.filter("node != pivot.node")
    pivot_pairs = non_pivots.selectExpr(
        "pivot.node AS a", "node AS b", "pivot.mates"
    ).distinct()
    pivot_edges = _confirmed(pivot_pairs, texts, similarity)
    best_pivot = F.max(F.struct("mates", "a"))["a"].alias("component")
    components = pivot_edges.groupBy(F.col("b").alias("node")).agg(best_pivot)

    mixed_members = _find_mixed_bucket_members(non_pivots, components)
    count_threshold = max(block_members // _SMALL_BUCKET_DIVISOR, 2)
    distinctive, rare_shingle_pairs = _find_rare_shingle_candidates(
        mixed_members, texts, similarity, count_threshold
    )

    def generate_tile_pairs(mixed_members: DataFrame, top_k: int | None) -> DataFrame:
        tiles = _build_tiles(
            mixed_members, distinctive, texts.drop("text"), block_members
        )
        return _find_candidate_pairs(tiles, similarity, top_k)

    new_edges = _confirmed(
        generate_tile_pairs(mixed_members, 1).union(rare_shingle_pairs),
        texts,
        similarity,
    )
    components = _merge_components(
        components, pivot_edges.select("a", "b").union(new_edges)
    )
    remaining_pairs = generate_tile_pairs(
        _find_mixed_bucket_members(non_pivots, components), None
    )
    remaining_edges = _confirmed(remaining_pairs, texts, similarity)
    return (
        components
        if remaining_edges.isEmpty()
        else _merge_components(components, remaining_edges)
    )


def _find_mixed_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple `components`, each with its `component`.

    `is_stray` flags outliers, meaning members outside their bucket's largest component. `strays` is
    the number of outliers in the bucket.
    """
    component = F.coalesce("component", "node").alias("component")
    labeled = members.join(components, "node", "left").select(
        "bucket", "node", component
    )
    labeled = staged(labeled, "labelled")
    mixed_buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter("total > largest.count")
    )
    outlier_exprs = (
        "component != largest.component AS is_stray",
        "total - largest.count AS strays",
    )
    return join_skewed(labeled, mixed_buckets, ["bucket"]).selectExpr(
        *labeled.columns, *outlier_exprs
    )


def _find_rare_shingle_candidates(
    mixed_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinctive outliers and the candidate pairs among them.

    Only buckets with more than `count_threshold` outliers are considered. The overlap of two pages
    is at most their shared rare shingles plus the smaller of their frequent shingle counts. A page
    is distinctive if its frequent shingles alone could not match it to a page of the same size.
    """
    outliers = (
        mixed_members.filter(f"is_stray AND strays > {count_threshold}")
        .select("node", "component")
        .distinct()
    )
    if (outliers := staged(outliers, "strays")).isEmpty():
        return outliers, outliers.toDF("a", "b")

    def hash_shingles(text: bytes) -> np.ndarray:
        return similarity.hashes(text).view(np.int64)

    shingle = F.explode(row_udf(hash_shingles, "array<bigint>")("text")).alias(
        "shingle"
    )
    postings = staged(
        semi_join_ids(texts, outliers.select("node")).select("node", shingle),
        "postings",
    )
    doc_freqs = postings.groupBy("shingle").count().filter("count > 1")
    shared_postings = staged(join_skewed(postings, doc_freqs, ["shingle"]), "shared")

    # Rows that share an id give a node multiple shingle sets, so the overlap bound would not hold.
    sizes = texts.groupBy("node").agg(
        F.expr("if(count(*) = 1, max(size), NULL) AS size")
    )
    frequent_counts = shared_postings.groupBy("node").agg(
        F.count_if(F.col("count") > count_threshold).alias("frequent")
    )
    node_stats = (
        outliers.join(sizes, "node")
        .join(frequent_counts, "node", "left")
        .fillna(0, "frequent")
    )
    rare_count = F.expr("size - frequent")
    distinctive = staged(
        node_stats.filter(~similarity.allows(rare_count, F.col("size"))), "distinctive"
    )

    rare_postings = shared_postings.filter(F.col("count") <= count_threshold).join(
        distinctive, "node", "left_semi"
    )
    pairs = (
        rare_postings.groupBy("shingle")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .count()
        .selectExpr("count", "nodes", "posexplode(nodes) AS (at, a)")
        .selectExpr("count", "a", "explode(slice(nodes, at + 2, size(nodes))) AS b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("rare"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            distinctive.selectExpr(f"node AS {side}", f"struct(*) AS of_{side}"), side
        )
    total_size = F.expr("of_a.size + of_b.size")
    max_overlap = F.expr("rare + least(of_a.frequent, of_b.frequent)")
    pairs = pairs.filter(similarity.allows(total_size - 2 * max_overlap, total_size))
    return distinctive, pairs.filter("of_a.component != of_b.component").select(
        "a", "b"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge and extend `components` with `edges`. Only cross-component edges are traversed."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    all_nodes = components.join(endpoints, "node", "full").selectExpr(
        "node", "nvl(component, node) component"
    )
    components = staged(all_nodes, "groups")
    for side in ("a", "b"):
        edges = edges.join(components.toDF(side, f"group_{side}"), side)
    cross_edges = edges.filter("group_a != group_b").selectExpr(
        "group_a AS a", "group_b AS b"
    )
    component_map = connected_components(
        staged(cross_edges.distinct(), "between")
    ).toDF("component", "whole")
    merged = join_skewed(components, component_map, ["component"], "left")
    return staged(
        merged.selectExpr("node", "nvl(whole, component) AS component"), "groups"
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node `pairs` (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    pairs = staged(pairs, "pairs")
    if pairs.isEmpty():
        return pairs

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for text_a, text_b, *pair in rows:
            if similarity.are_linked(get_shingles(text_a), get_shingles(text_b)):
                yield pair

    # A pivot can be a heavily skewed join key. Spark splits skewed partitions by byte size, so join
    # the pivot side last, when the pairs already include the other side's text.
    with_texts = pairs
    for side in ("b", "a"):
        with_texts = with_texts.join(
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}"), side
        )
    text_pairs = with_texts.select("text_a", "text_b", *pairs.columns)
    return staged(map_tuples(text_pairs, verify_pairs, pairs.schema.toDDL()), "links")


def _build_tiles(
    mixed_members: DataFrame,
    distinctive: DataFrame,
    parities: DataFrame,
    block_members: int,
) -> DataFrame:
    """Hash-partition each bucket's members into blocks and replicate them to tiles (block pairs).

    A bucket has three kinds of blocks: ordinary outliers (0), `distinctive` pages (1) and its
    largest component (2). All blocks are paired, except that kinds 1 and 2 need no comparison with
    their own kind.
    """
    distinctive_flags = distinctive.selectExpr("node", "1 AS mark")
    kind = F.expr("nvl(mark, if(is_stray, 0, 2))")
    members = staged(
        mixed_members.join(distinctive_flags, "node", "left").withColumn("kind", kind),
        "mixed",
    )
    blocks_per_kind = (
        F.ceil(F.count_if(F.col("kind") == kind) / block_members) for kind in range(3)
    )
    block_counts = members.groupBy("bucket").agg(
        F.array(*blocks_per_kind).alias("blocks")
    )
    # Blocks of kind k have ids k, k + 3, k + 6, and so on.
    paired_blocks_sql = """explode(flatten(transform(blocks, (count, other) -> if(
        count = 0 OR other = kind AND kind > 0, array(), sequence(other, 3 * count - 1, 3)))))"""
    return (
        join_skewed(members, block_counts, ["bucket"])
        .withColumn("block", F.expr("kind + 3 * pmod(xxhash64(node), blocks[kind])"))
        .join(parities, "node")
        .withColumn("met", F.expr(paired_blocks_sql))
        .withColumns(
            {"left": F.least("block", "met"), "right": F.greatest("block", "met")}
        )
        .select(
            "bucket", "left", "right", "block", "node", "component", "size", "bitmap"
        )
    )


def _find_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, top_k: int | None
) -> DataFrame:
    """Return cross-component pairs that pass the parity filter.

    Within each tile, keeps a member's best `top_k` candidates, or all of them if `top_k` is None.
    """

    def filter_tile_pairs(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (_, left, right), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            *id_columns, sizes, bitmaps = zip(*(row[3:] for row in tile_rows))
            blocks, nodes, components = map(np.array, id_columns)
            table = ParityTable(similarity, sizes, bitmaps)
            right_indices = np.flatnonzero(blocks == right)
            for left_idx in np.flatnonzero(blocks == left):
                is_candidate = (right_indices > left_idx) & (
                    components[right_indices] != components[left_idx]
                )
                for right_idx in table.possible_partners(
                    left_idx, right_indices[is_candidate]
                )[:top_k]:
                    yield sorted((nodes.item(left_idx), nodes.item(right_idx)))

    tile_key = ("bucket", "left", "right")
    sorted_tiles = tiles.repartition(*tile_key).sortWithinPartitions(
        *tile_key, "block", "node", "bitmap"
    )
    return map_tuples(sorted_tiles, filter_tile_pairs, "a bigint, b bigint").distinct()
