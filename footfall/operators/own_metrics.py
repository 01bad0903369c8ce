"""Custom metrics defined in a report request: goals, hit-level aggregates and ratios.

Each resolves to a `Term` like the built-in metrics, so it shares the report's scan, sessionization
and aggregation, and works with any dimension or filter. Conditions and values are Spark SQL
expressions over the hit columns.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from footfall.operators.metrics import DIMENSIONS, METRICS, Term, ratio_metric

_METRIC_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
# Repeated values do not affect these aggregates, so rows can be deduplicated before the shuffle.
_DUPLICATE_INSENSITIVE_FUNCTIONS = (
    "count_distinct",
    "approx_count_distinct",
    "min",
    "max",
)


@dataclass(frozen=True)
class Goal:
    """Counts the sessions with a hit that has a given tracker goal id or meets a SQL condition."""

    name: str
    reached_by: int | str

    def term(self, _: Callable[[str], Term]) -> Term:
        """Build the aggregate expression and the hit-level fact it reads."""
        fact = f"own_{self.name}"
        criterion = self.reached_by
        condition = (
            f"array_contains(goal_ids, {criterion})"
            if isinstance(criterion, int)
            else criterion
        )
        sql = f"count(DISTINCT session) FILTER (WHERE {fact})"
        return Term(sql, ("session", fact), facts={fact: f"({condition}) IS TRUE"})


@dataclass(frozen=True)
class Aggregate:
    """Aggregates `value` with `function` over the deduplicated hits that match `where`.

    The function is ``count_distinct`` or any single-argument Spark aggregate that ignores nulls,
    such as ``count``, ``sum``, ``avg`` or ``max``.
    """

    name: str
    function: str
    value: str = "hit_id"
    where: str = "true"

    def term(self, _: Callable[[str], Term]) -> Term:
        """Build the aggregate expression and the hit-level facts it reads."""
        fact = f"own_{self.name}"
        function = self.function.lower()
        if not _METRIC_NAME_PATTERN.fullmatch(function):
            raise ValueError(
                f"{self.name} needs the name of a function, not {self.function!r}"
            )
        sql = (
            f"count(DISTINCT {fact})"
            if function == "count_distinct"
            else f"{function}({fact})"
        )
        facts = {fact: f"if({self.where}, {self.value}, NULL)"}
        if function not in _DUPLICATE_INSENSITIVE_FUNCTIONS:
            facts[f"hit_of_{self.name}"] = f"if({self.where}, hit_id, NULL)"
        return Term(sql, tuple(facts), facts=facts)


@dataclass(frozen=True)
class Ratio:
    """The unrounded `scale * numerator / denominator`; null if the denominator is zero or null."""

    name: str
    numerator: str
    denominator: str
    scale: int = 1

    def term(self, resolve: Callable[[str], Term]) -> Term:
        """Build the ratio expression, using `resolve` to look up its operands by name."""
        return ratio_metric(
            resolve(self.numerator), resolve(self.denominator), self.scale
        )


CustomMetric = Goal | Aggregate | Ratio


def resolve_metrics(custom_metrics: Sequence[CustomMetric]) -> dict[str, Term]:
    """Return the built-in metrics plus `custom_metrics`, which may reference each other in any order.

    Raises `ValueError` for an invalid or duplicate name (compared case-insensitively), a reference
    to an unknown metric, or a circular reference.
    """
    resolved, pending = dict(METRICS), {}
    for metric in custom_metrics:
        if not _METRIC_NAME_PATTERN.fullmatch(metric.name):
            raise ValueError(
                f"{metric.name!r} is not a name of letters, digits and underscores"
            )
        if metric.name.lower() in map(str.lower, (*METRICS, *DIMENSIONS, *pending)):
            raise ValueError(f"the name {metric.name} is already taken")
        pending[metric.name] = metric
    custom_names = list(pending)

    def resolve(name: str) -> Term:
        if name in pending:
            resolved[name] = pending.pop(name).term(resolve)
        if name in custom_names and name not in resolved:
            raise ValueError(f"{name} refers to itself")
        if name not in resolved:
            raise ValueError(f"unknown metric {name}")
        return resolved[name]

    return METRICS | {name: resolve(name) for name in custom_names}
