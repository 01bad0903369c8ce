"""Site search reports: search volume, top terms and search exits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange, month_start
from footfall.functions.text import strip
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.operators.sequences import pageview_steps
from footfall.operators.sessions import VISITOR_DAY_KEY
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir


def extract_searches(hits: DataFrame) -> DataFrame:
    """Return one row per search results page view, with its `term` and the `next_term`, if any."""
    search_visitor_days = (
        hits.filter("search_term IS NOT NULL").select(*VISITOR_DAY_KEY).distinct()
    )
    hits = join_skewed(hits, search_visitor_days, VISITOR_DAY_KEY, "left_semi")
    steps = pageview_steps(hits, F.col("search_term")).filter("value IS NOT NULL")
    return steps.withColumnsRenamed({"value": "term", "next_value": "next_term"})


def site_search_daily(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Restate the last eight days of searches, unique searches, refinements and exits."""

    def build(days: DateRange) -> DataFrame:
        return (
            extract_searches(read_hits(spark, data_dir, days))
            .groupBy(F.col("date").alias("search_date"), "view_name")
            .agg(
                F.expr("count_if(is_exit) AS search_exits"),
                F.expr("count(DISTINCT session, term) AS search_uniques"),
                F.expr("count_if(next_term != term) AS search_refinements"),
                F.expr("count(*) AS search_result_views"),
            )
        )

    layout = partition_by_month("search_date")
    target = run.target(spark, "site_search_daily", layout, date_column="search_date")
    return restate(target, build, run.recent(7), slices=["search_date"])


def top_search_terms(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS, count: int = 20
) -> DataFrame:
    """Return the top search terms per month and view, ignoring case and surrounding whitespace."""
    term_counts = (
        extract_searches(read_hits(spark, data_dir, days))
        .withColumn("term", F.lower(strip("term")))
        .filter("term != ''")
        .groupBy(month_start("date").alias("month"), "view_name", "term")
        .agg(
            F.expr("count(*) AS searches"),
            F.expr("count(DISTINCT session) AS sessions"),
            F.expr("count_if(is_exit) AS exits"),
        )
    )
    order_by = [F.desc("sessions"), F.desc("searches"), "term"]
    return top_per_group(term_counts, ["month", "view_name"], order_by, count).select(
        "month", "view_name", "rank", "term", "searches", "sessions", "exits"
    )
