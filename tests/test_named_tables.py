"""Tests for reading published tables by name through the catalog."""

import uuid
from dataclasses import replace

import pytest

from footfall.cli import main
from footfall.functions.dates import DateRange
from footfall.jobs.content.help_centre import faq_page_views
from footfall.plans.catch_up import catch_up
from footfall.plans.run import Run
from footfall.plans.target import LoadAbortedError, RepairOptions
from footfall.sinks.layouts import partition_by_month
from footfall.sinks.warehouse import register_tables
from footfall.sql_definitions import definition
from tests.support import (
    list_data_files,
    with_failing_column,
    make_hit,
    rows,
    write_tables,
)
from tests.test_load_plans import jan, source, get_versions_by_day

# One load for each write strategy.
TABLE_NAMES = "site_search_daily app_attribution email_campaign_kpis period_users visitor_days".split()


def with_unique_namespace(run: Run) -> Run:
    return replace(run, namespace=f"shop_{uuid.uuid4().hex}")


def test_reload_clears_emptied_partitions_without_rewriting_others(spark, run):
    run = with_unique_namespace(run)
    target = run.target(spark, "job", partition_by_month())
    table_name = f"{run.namespace}.job"
    catch_up(target, source(spark, 1), jan(4))
    files_before = list_data_files(target.table.path)
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["date"]

    run_without_namespace = Run(
        warehouse=run.warehouse, mending=RepairOptions(reload=DateRange(jan(2), jan(4)))
    )
    reload_target = run_without_namespace.target(spark, "job", partition_by_month())
    with pytest.raises(LoadAbortedError, match="made-up failure"):
        catch_up(
            reload_target,
            lambda days: with_failing_column(source(spark, 2, [3])(days), "version"),
            jan(4),
        )
    assert get_versions_by_day(spark.table(table_name)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]

    catch_up(reload_target, source(spark, 2, [3]), jan(4))
    for df in (spark.table(table_name), spark.read.parquet(target.table.path)):
        assert get_versions_by_day(df) == [(1, 1), (3, 2)]
        assert df.columns == ["id", "app", "version", "date"]
    assert [
        file[:15] for file in files_before & list_data_files(target.table.path)
    ] == ["date=2021-01-01"]
    catch_up(target, source(spark, 3), jan(5))
    assert get_versions_by_day(spark.table(table_name)) == [
        (1, 1),
        (3, 2),
        (4, 3),
        (5, 3),
    ]


def test_tables_missing_from_catalog_are_reregistered(spark, tmp_path, run, capsys):
    run = with_unique_namespace(run)
    hits = [make_hit(1, "2021-01-04 10:00", page_path="/faq/returns")]
    options = f"--data {write_tables(tmp_path, hits=hits)} --warehouse {run.warehouse}"
    options += f" --run-date 2021-01-09 --namespace {run.namespace}"
    assert main(f"load faq_page_views faq_events {options}".split()) == 0
    spark.sql(f"DROP TABLE {run.namespace}.faq_page_views")
    files_before = list_data_files(run.warehouse)

    statement = f"SELECT page_path FROM {run.namespace}.faq_page_views"
    assert main(["sql", statement, "--warehouse", run.warehouse]) == 0
    assert "/faq/returns" in capsys.readouterr().out
    names = register_tables(spark, run.warehouse, with_unique_namespace(run).namespace)
    assert [spark.table(name).count() for name in names] == [0, 1]
    assert list_data_files(run.warehouse) == files_before
