"""Report requests materialized as daily tables, defined in Python or in a JSON file.

A saved report behaves like a built-in load: it is audited, and can be reloaded, backfilled,
corrected, published by name and updated from the stream. A file contains a list of definitions:

    [{"name": "signups_daily", "restated_days": 4,
      "dimensions": ["date", "medium"], "metrics": ["sessions", "signups", "signup_rate"],
      "filters": [{"column": "device", "operator": "exact", "values": ["mobile"]}],
      "goals": [{"name": "signups", "reached_by": 3}],
      "ratios": [{"name": "signup_rate", "numerator": "signups", "denominator": "sessions"}]}]

A definition may also have `views`, and `aggregates` with the fields of `Aggregate`.
"""

import json
import re
from dataclasses import asdict, dataclass, replace
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.traffic.requests import ReportRequest, custom_report
from footfall.operators.filters import DimensionFilter
from footfall.operators.hits import IS_PAGEVIEW, IS_PURCHASE
from footfall.operators.own_metrics import Aggregate, Goal, Ratio
from footfall.plans.catch_up import catch_up
from footfall.plans.reconcile import DEFAULT_TOLERANCE
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.target import failures_logged
from footfall.sinks import files, notes
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_day
from footfall.sources.tables import DataDir
from footfall.streaming.daily_loads import (
    AffectedDatesFn,
    days_of_first_visits,
    own_days,
)

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_CUSTOM_METRIC_TYPES = {"goals": Goal, "aggregates": Aggregate, "ratios": Ratio}


@dataclass(frozen=True)
class SavedReport:
    """A `request` materialized as the date-partitioned warehouse table `name`.

    Each run overwrites the last `restated_days` days up to the run date. If that is zero, the load
    is incremental, with reconciliation checks, and appends days once their data is final.
    """

    name: str
    request: ReportRequest
    restated_days: int = 0

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"{self.name!r} is not a name of small letters, digits and _"
            )
        if "date" not in self.request.dimensions:
            raise ValueError(f"{self.name} needs the dimension date")
        if self.request.days != ALL_DAYS or self.request.order:
            raise ValueError(
                f"{self.name} is a table, and takes neither days nor an order"
            )
        if self.restated_days < 0:
            raise ValueError(f"{self.name} cannot restate {self.restated_days} days")

    @classmethod
    def parse(cls, definition: dict) -> Self:
        """Parse a saved report from one JSON definition."""
        fields = dict(definition)
        name = fields.pop("name", "")
        restated_days = fields.pop("restated_days", 0)
        try:
            custom_metrics = [
                metric_cls(**spec)
                for key, metric_cls in _CUSTOM_METRIC_TYPES.items()
                for spec in fields.pop(key, ())
            ]
            filters = [
                DimensionFilter(**_lists_to_tuples(spec))
                for spec in fields.pop("filters", ())
            ]
            request = ReportRequest(
                **_lists_to_tuples(
                    fields | {"filters": filters, "own_metrics": custom_metrics}
                )
            )
            return cls(name, request, restated_days)
        except TypeError as error:
            raise ValueError(
                f"the definition of {name!r} is malformed: {error}"
            ) from error

    @property
    def reach(self) -> AffectedDatesFn:
        """The function that determines which dates of the table incoming hits can affect."""
        return days_of_first_visits if self.request.counts_new_users else own_days

    def load(
        self, spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
    ) -> DataFrame:
        """Update the table and return its contents.

        A table populated by another job or request is rejected and left unchanged, since its
        partitions would otherwise be inconsistent. Save a changed request under a new name.
        """
        run = run.located(spark)
        with failures_logged(run.audit(spark), self.name, Mode.DISPATCH):
            self._claim(spark, run.path(spark, self.name))
        target = run.target(spark, self.name, partition_by_day())

        def build(days: DateRange) -> DataFrame:
            return custom_report(spark, data_dir, run, replace(self.request, days=days))

        if self.restated_days:
            return restate(target, build, run.recent(self.restated_days - 1))
        return catch_up(target, build, run.settled, DEFAULT_TOLERANCE)

    def _claim(self, spark: SparkSession, path: str) -> None:
        metadata_path = f"{path}/_request"
        request_json = json.dumps(asdict(self.request), sort_keys=True)
        if notes.read_note(spark, metadata_path) != request_json:
            if files.has_partitions(spark, path):
                raise ValueError(f"{path} holds the rows of another request or job")
            notes.write_note(spark, metadata_path, request_json)


def read_saved_reports(path: str | Path) -> dict[str, SavedReport]:
    """Read saved reports from a JSON file, keyed by name."""
    reports = {}
    for report in map(
        SavedReport.parse, json.loads(Path(path).read_text(encoding="utf-8"))
    ):
        if reports.setdefault(report.name, report) is not report:
            raise ValueError(f"{report.name} is defined twice")
    return reports


def _lists_to_tuples(fields: dict) -> dict:
    return {
        key: tuple(value) if type(value) is list else value
        for key, value in fields.items()
    }


_CHECKOUT_METRICS = (
    Goal("cart_sessions", "hit_type = 'add_to_cart'"),
    Goal("checkout_sessions", f"{IS_PAGEVIEW} AND contains(page_path, '/checkout')"),
    Aggregate("products_sold", "count_distinct", "product_id", IS_PURCHASE),
    Ratio("orders_per_cart_session", "goal12_completions", "cart_sessions"),
)
CHECKOUT_GOALS = SavedReport(
    "checkout_goals_daily",
    ReportRequest(
        dimensions=("date", "view_name", "device"),
        metrics=(
            "sessions",
            "goal12_completions",
            *(metric.name for metric in _CHECKOUT_METRICS),
        ),
        own_metrics=_CHECKOUT_METRICS,
    ),
    restated_days=4,
)


def checkout_goals_daily(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Restate daily add-to-cart, checkout and order session counts by view and device."""
    return CHECKOUT_GOALS.load(spark, data_dir, run)
