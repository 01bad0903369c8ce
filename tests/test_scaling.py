"""Tests for physical plan properties, such as skew handling, that small results cannot show."""

import datetime as dt
import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.jobs.merchandising.carousels import carousel_page_views
from footfall.jobs.traffic.ingest import ingest_hits
from footfall.models.recommendations import extract_product_transitions
from footfall.operators.joins import join_skewed, join_salting_hot_keys
from footfall.operators.ranking import top_per_group
from footfall.operators.sequences import funnel_depth, asof_join, pageview_steps
from footfall.operators.sessions import sessionize
from footfall.session import CHECKPOINT_SETTING, new_scratch_path, session_option
from tests.support import day, rows

ONE_DAY = DateRange(day("2021-03-21"), day("2021-03-21"))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Simulate large data: disable broadcast joins and coalescing, and lower the skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_option(spark, name, value))
        yield


@pytest.fixture(params=["id DIV 2", "0"], ids=["all-day", "stuck-clock"])
def endless_session(request, spark):
    return spark.range(100_000).selectExpr(
        "id AS hit_id",
        "7L AS user_id",
        "'Web' AS view_name",
        "'pageview' AS hit_type",
        "DATE '2021-01-05' AS date",
        f"TIMESTAMP_NTZ '2021-01-05 00:00:00' + make_dt_interval(0, 0, 0, {request.param}) AS ts",
    )


def assert_balanced_and_correct(df, condition):
    partition_counts = df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("hits"), F.count_if(F.expr(condition)).alias("right")
    )
    sizes, correct_counts = zip(*rows(partition_counts, "hits", "right"))
    assert sum(sizes) == sum(correct_counts) == 100_000
    assert max(sizes) < 10_000


def test_sessionize_balances_skewed_session(endless_session):
    assert_balanced_and_correct(
        sessionize(endless_session), "session_id = 0 AND hit_no = hit_id + 1"
    )


def test_pageview_steps_and_funnel_depth_handle_skewed_session(endless_session):
    steps = pageview_steps(endless_session, F.col("hit_id"))
    is_linked = (
        "if(is_exit, 100000, next_value) = value + 1 AND is_entrance = (value = 0)"
    )
    assert_balanced_and_correct(steps, is_linked)

    stages = [F.col("hit_id") == hit_id for hit_id in (5, 40_000, 90_000, 60_000)]
    assert rows(funnel_depth(endless_session, stages), "depth") == [(3,)]


def test_asof_join_balances_skewed_session(endless_session):
    clicks = endless_session.filter("hit_id % 2 = 1").withColumn(
        "hit_id", -F.col("hit_id")
    )
    matches = asof_join(endless_session, clicks, dt.timedelta(minutes=30))
    assert_balanced_and_correct(
        matches, "match.ts = ts AND -match.hit_id IN (1, hit_id | 1)"
    )


def test_product_transitions_balance_skewed_session(endless_session):
    first_hit = endless_session.filter("hit_id = 0").withColumn("hit_id", F.lit(-1))
    interactions = endless_session.union(first_hit).withColumn(
        "product_id", F.col("hit_id")
    )
    assert_balanced_and_correct(extract_product_transitions(interactions), "b = a + 1")


def test_sessionize_splits_hot_timestamp_with_one_percent_of_hits(spark):
    hits = spark.range(400_000).selectExpr(
        "id AS hit_id",
        "if(id % 100 = 0, -1, id DIV 5) AS user_id",
        "'Web' AS view_name",
        "DATE '2021-01-05' AS date",
        "TIMESTAMP_NTZ '2021-01-05 00:00:00' + make_dt_interval(0, 0, id % 100 * 10) AS ts",
    )
    sessionized = sessionize(hits).withColumn("task", F.spark_partition_id())
    partition_counts = (
        sessionized.filter("user_id = -1 AND hit_no = hit_id / 100 + 1")
        .groupBy("task")
        .count()
    )
    sizes = [size for (size,) in rows(partition_counts, "count")]
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_salted_join_balances_hot_key_without_aqe_skew_join(spark):
    facts = spark.range(100_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    lookup = spark.range(100_000).selectExpr("id AS k", "-id AS found")
    with session_option(spark, "spark.sql.adaptive.skewJoin.enabled", "false"):
        assert_balanced_and_correct(
            join_salting_hot_keys(facts, lookup, "k", "id"), "found = -k"
        )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    numbers = spark.range(300_000, numPartitions=8)
    facts = numbers.selectExpr("if(id % 3 = 0, 0, id % 999) AS k", "id")
    totals = facts.groupBy("k").count()

    def uses_skew_join(joined):
        result = joined.groupBy("k").agg(F.max("id"), F.max("count"))
        result.collect()
        return "skew=true" in get_physical_plan(result)

    assert uses_skew_join(join_skewed(facts, totals, ["k"]))
    assert not uses_skew_join(facts.join(totals, "k"))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    ranked = top_per_group(
        spark.range(100).withColumn("g", F.expr("id % 2")), ["g"], ["id"], 3
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", get_physical_plan(ranked))


def test_session_option_is_restored_after_overlapping_contexts(spark):
    first, second = (session_option(spark, "footfall.test", "on") for _ in range(2))
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("footfall.test") == "on"
    assert spark.conf.get("footfall.test", None) is None


def test_cluster_requires_shared_scratch_directory():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch/"})
    assert new_scratch_path(configured_session, "step").startswith(
        "hdfs:///scratch/footfall/step-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_cluster_session({}), "step")
