"""Quality rules applied as a short-circuit cascade, using only DataFrame operations.

A document is rejected by the first rule it fails, and later rules are never evaluated on it. Each
measure is computed when a rule first needs it and is reused by later rules.

Each rule is profiled on a sample, and the rules are ordered by rejections per second. The sample
affects only the order, and therefore the cost. It cannot change which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import text_or_empty
from footfall.llm.text_measures import (
    MeasureColumns,
    get_required_measures,
    with_measures,
)
from footfall.session import staged

SAMPLE_ROWS = 1000
_SAMPLE_PARTITIONS = 4
_TIMER_RESOLUTION = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents for which `rejects` is true. A null result passes.

    The predicate's parameter names select its input columns: `text` or any of
    `text_measures.MEASURES`.
    """

    name: str
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample and the rows it rejects at its position in the cascade."""

    rule: QualityRule
    seconds: float
    rejections: int


BASE_RULES = (
    QualityRule("too_short", lambda n_words: n_words < 10),
    QualityRule(
        "repeated_words",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 20 * n_words,
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "symbols", lambda n_symbols, word_chars: 100 * n_symbols > 5 * word_chars
    ),
    QualityRule(
        "capitals", lambda n_capitals, word_chars: 100 * n_capitals > 50 * word_chars
    ),
    QualityRule(
        "few_letters",
        lambda n_non_letters, word_chars: 100 * n_non_letters > 50 * word_chars,
    ),
    QualityRule(
        "repeated_lines", lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines
    ),
)


def first_failed_rule(rules: Sequence[QualityRule], measures: MeasureColumns) -> Column:
    """Return the name of the first rule that a row fails, reusing the already computed `measures`.

    The rules become nested CASE expressions, which Spark short-circuits at the first true condition.
    """
    if not rules:
        return F.lit(None).cast("string")
    rule, *remaining_rules = rules
    measure_names = get_required_measures(rule.rejects)

    def apply_rule(measures: MeasureColumns) -> Column:
        is_rejected = rule.rejects(*(measures[name] for name in measure_names))
        return F.when(is_rejected, rule.name).otherwise(
            first_failed_rule(remaining_rules, measures)
        )

    return with_measures(measure_names, measures, apply_rule)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Order `rules` by rejections per unit cost, measured on about `sample_rows` full texts.

    Rules overlap, so they are chosen greedily: each position goes to the rule that does best on the
    sampled rows that passed all earlier rules. Ties, as on an empty table, go to the cheaper rule.
    """
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    sample_df = staged(sampled_texts.repartition(_SAMPLE_PARTITIONS), "rule-sample")
    rule_exprs = [first_failed_rule([rule], {"text": F.col("text")}) for rule in rules]

    outcome_counts = sample_df.groupBy(F.array(*rule_exprs)).count().collect()
    scan_seconds = min(
        _time_expression(sample_df, F.octet_length("text")) for _ in range(2)
    )
    costs = [
        max(_time_expression(sample_df, expr) - scan_seconds, _TIMER_RESOLUTION)
        for expr in rule_exprs
    ]

    profiles, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(count for failed, count in outcome_counts if failed[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        profiles.append(RuleProfile(rules[best], costs[best], rejections[best]))
        remaining.remove(best)
        outcome_counts = [
            (failed, count) for failed, count in outcome_counts if not failed[best]
        ]
    return profiles


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows whose full `text` passes every rule, preserving all columns.

    Null text is treated as empty, which the default rules reject. No other column is read, duplicate
    rows get the same result, and empty input gives empty output.
    """
    cascade = [profile.rule for profile in order_rules(docs, rules)]
    return docs.filter(first_failed_rule(cascade, {"text": text_or_empty()}).isNull())


def evaluate_documents(
    docs: DataFrame,
    output_measures: Sequence[str] = (),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return `doc_id`, the `output_measures`, `rejected_by` and `kept` for every row.

    `kept` matches `filter_by_quality`. Output measures are computed once for every row, the others
    only when the cascade reaches them. If a row fails several rules, `rejected_by` names the first
    in this run's order. Null ids pass through and other columns are dropped.
    """
    cascade = [profile.rule for profile in order_rules(docs, rules)]

    def build_result(measures: MeasureColumns) -> Column:
        rejected_by = first_failed_rule(cascade, measures).alias("rejected_by")
        return F.struct(
            *(measures[name].alias(name) for name in output_measures), rejected_by
        )

    result_col = with_measures(output_measures, {"text": text_or_empty()}, build_result)
    evaluated_df = docs.select("doc_id", F.inline(F.array(result_col)))
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def _time_expression(sample_df: DataFrame, expr: Column) -> float:
    writer = sample_df.select(expr.alias("value")).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
