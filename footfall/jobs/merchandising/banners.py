"""Impressions, clicks and attributed sales per on-site banner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.jobs.audience.presence import read_visitor_slots
from footfall.operators.metrics import PROMOTION_COLUMNS
from footfall.operators.report import build_report
from footfall.operators.shaping import clean_text, replace_not_set
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Maps report metrics to their column names in the banner table.
_METRIC_ALIASES = {
    "goal18_completions": "new_customers",
    "promo_views": "impressions",
    "promo_clicks": "clicks",
    "transactions": "orders",
    "promo_ctr": "ctr",
    "revenue": "gmv",
}
_COLUMN_WIDTHS = {"promo_name": 190, "promo_position": 190}
_CTR_DECIMALS = 10


def compute_banner_metrics(
    hits: DataFrame, slots: DataFrame | None = None
) -> DataFrame:
    """Compute daily metrics per banner, dropping positions with a double quote (leaked markup)."""
    dimensions = ["date", "view_name", *PROMOTION_COLUMNS]
    has_banner = F.coalesce(*PROMOTION_COLUMNS).isNotNull()
    banners = (
        build_report(hits, dimensions, list(_METRIC_ALIASES), [has_banner], slots=slots)
        .filter(~F.col("promo_position").contains('"'))
        .withColumnsRenamed(_METRIC_ALIASES)
        .withColumn("ctr", F.round("ctr", _CTR_DECIMALS))
    )
    normalized = replace_not_set(
        banners, ["promo_id", "promo_creative", "promo_name"], None
    )
    return clean_text(normalized, _COLUMN_WIDTHS)


def banner_performance(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Restate the last four days of impressions, clicks, orders and sales per banner."""

    def build(days: DateRange) -> DataFrame:
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        return compute_banner_metrics(hits, slots)

    return restate(
        run.target(spark, "banner_performance", partition_by_month()),
        build,
        run.recent(3),
    )
