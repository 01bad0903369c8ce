"""Resample sources to target mixture weights using only DataFrame operations.

Each source gets a word budget, which is first allocated to full epochs that each include every
document once. The remainder is filled by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): each document gets an exponential random key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the remaining budget.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    isolate_columns,
    text_or_empty,
)
from footfall.llm.ordering import exclusive_prefix_sum, with_prefix_sums
from footfall.session import staged

_MIN_QUALITY = 1e-3


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up source weights by name. The None key applies to documents with a null source."""
    by_name = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(F.lit(list(by_name)), F.lit(list(by_name.values())))
    source_weight = F.try_element_at(lookup.cast("map<string,double>"), F.col("source"))
    null_source_weight = F.when(
        F.col("source").isNull(), float(weights.get(None, default))
    )
    return F.coalesce(source_weight, null_source_weight, F.lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("source_no") % len(weights)
    )


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, steeply penalizing its fraction of digits, symbols and punctuation."""
    non_prose_chars = F.length(
        F.regexp_replace(text, rf"[a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]+", "")
    )
    return F.pow(1 - F.try_divide(non_prose_chars, F.length(text)), 4)


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a data mixture.

    The total budget is `scale` times the corpus word count. It is split across sources by `weight`,
    an expression over `source`, `source_no` and `source_size`. Sources with a null or non-positive
    weight are excluded. Each source is capped at `max_epochs` times its size, and any excess is
    redistributed to the others. `quality` maps a document's text to its sampling weight; null or
    very small weights are clamped to 0.001.
    """

    weight: Column
    scale: float = 1.0
    max_epochs: float = 2.0
    quality: Callable[[Column], Column] = prose_quality
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling plan for each row of `docs`, which needs `doc_id`, `text` and `source`.

    Returns `doc_id`, its `size` in words, its source's `source_size` and `target`, the words
    `taken`, `source` and the number of `copies`. Each source ends within half a document of its
    target, and the result is independent of row order and partitioning.

    Null text counts as zero words, and sources with no words are not sampled. Null sources and ids
    are treated like any other value. Rows with the same id, text and source get the same sampling
    key, and the budget cutoff may fall among them. Other columns are ignored, and empty input gives
    empty output.
    """
    keyed_docs = docs.select(
        "doc_id", *(col.alias(name) for name, col in _sampling_columns(config).items())
    )
    keyed_docs = staged(keyed_docs, "draws")
    return _with_copy_counts(
        keyed_docs, _build_source_plans(keyed_docs, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs`, with all its columns, repeated as often as `plan_mix` specifies.

    The output is shuffled so that rows are not clustered by source or by document.
    """
    keyed_docs, input_cols = isolate_columns(docs, **_sampling_columns(config))
    plans = _build_source_plans(
        staged(keyed_docs.select("source", "size", "key"), "draws"), config
    )
    return (
        _with_copy_counts(keyed_docs, plans)
        .withColumn(
            "epoch", F.expr("explode(if(copies > 0, sequence(1, copies), NULL))")
        )
        .withColumn("place", F.xxhash64("key", "epoch"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*input_cols)
    )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    """Return expressions for a document's `source`, `size` and sampling `key`."""
    text = text_or_empty()
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", text), 12)
    exponential = -F.log((hash_bits + 0.5) / float(1 << 52))
    return {
        "source": F.col("source"),
        "size": F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint"),
        "key": exponential / F.greatest(config.quality(text), F.lit(_MIN_QUALITY)),
    }


def _compute_source_budgets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a remainder (`rest`).

    Uses water-filling: after redistribution, each source is either at its cap (`ceiling`) or at a
    common `level` of words per unit of weight. Sources saturate in order of cap divided by weight.
    Assuming only the first k are saturated gives a candidate level, and the true level is the
    maximum over all k.
    """
    weight = F.greatest(config.weight.cast("double"), F.lit(0.0))
    ceiling = F.when(
        F.col("weight") > 0, F.col("source_size") * float(config.max_epochs)
    )
    saturation_order = [F.try_divide("ceiling", "weight"), "source_no"]
    global_window = Window.partitionBy()
    total_budget = F.sum("source_size").over(global_window) * config.scale
    remaining_budget = total_budget - exclusive_prefix_sum("ceiling", saturation_order)
    remaining_weight = F.sum("weight").over(global_window) - exclusive_prefix_sum(
        "weight", saturation_order
    )
    level = F.max("level").over(global_window)
    source_order_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        keyed_docs.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(source_order_window) - 1)
        .withColumn("weight", weight)
        .withColumn("ceiling", ceiling.otherwise(0.0))
        .withColumn("level", F.try_divide(remaining_budget, remaining_weight))
        .withColumn("target", F.least("ceiling", level * F.col("weight")))
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
        .select("source", "source_no", "source_size", "target", "epochs", "rest")
    )


def _build_source_plans(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's budget with its cutoff key, `last_key` (null if the sample is empty).

    If only some of the rows tied at the cutoff fit, `words_left` is the budget remaining for them.
    """
    budgets = staged(_compute_source_budgets(keyed_docs, config), "budgets")
    candidates = (
        _join_on_source(keyed_docs, budgets.filter("rest > 0"))
        .groupBy("source_no", "rest", "key")
        .agg(F.sum("size").alias("size"), F.max("size").alias("each"))
    )
    words_left_sql = "if(before + size - each / 2 < rest, NULL, rest - before)"
    cutoffs = (
        with_prefix_sums(candidates, "source_no", "key", "size")
        .filter("before + each / 2 < rest")
        .groupBy("source_no")
        .agg(
            F.max("key").alias("last_key"),
            F.expr(f"max_by({words_left_sql}, key) AS words_left"),
        )
    )
    return staged(budgets.join(cutoffs, "source_no", "left"), "mix")


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Null-safe join to staged `sources`. Spark broadcasts it if small, or else splits skewed keys."""
    lookup = sources.withColumnRenamed("source", "listed_source")
    return rows.join(lookup, F.expr("source <=> listed_source")).drop("listed_source")


def _with_copy_counts(keyed_docs: DataFrame, plans: DataFrame) -> DataFrame:
    joined = _join_on_source(keyed_docs, plans)
    with_copies = joined.withColumn(
        "copies", F.expr("epochs + if(key <= last_key, 1, 0)")
    )
    if plans.filter("words_left IS NOT NULL").isEmpty():
        return with_copies
    is_tied = F.expr("words_left IS NOT NULL AND key = last_key")
    tiebreaker = F.monotonically_increasing_id()
    tied = staged(joined.filter(is_tied).withColumn("turn", tiebreaker), "tied")
    copies = F.expr("epochs + if(before + size / 2 < words_left, 1, 0)")
    resolved_ties = with_prefix_sums(tied, "source_no", "turn", "size").withColumn(
        "copies", copies
    )
    return with_copies.filter(~is_tied).union(resolved_ties.select(with_copies.columns))
