"""Corrections for late-arriving, replaced or deleted hit files.

The `ingest_hits` ledger records the dates each file contributed to and the entry in which the file
last changed. Each downstream table checkpoints the number of ledger entries it has processed. A
correction therefore rebuilds only the dates of later entries, including entries written by nightly
runs since the previous correction, and a restart resumes from the table where the run stopped.
"""

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import covering_ranges
from footfall.jobs.audience.presence import DIGESTS
from footfall.jobs.audience.profiles import profile_table, visitor_profiles
from footfall.jobs.traffic.ingest import (
    hit_ledger,
    hit_table,
    ingest_hits,
    withdraw_hits,
)
from footfall.plans.nightly import Loader
from footfall.plans.run import Run
from footfall.plans.target import RepairOptions, failures_logged
from footfall.session import temporary_stages
from footfall.sinks import notes
from footfall.sinks.audit import Mode
from footfall.sources.tables import DataDir, Inputs
from footfall.streaming.daily_loads import IncomingBatch, AffectedDatesFn, own_days

_JOB_NAME = "correct_hits"
# Visitor tables reload one range at a time, so non-contiguous dates are merged into a few ranges.
_MAX_RELOADS = 4


def correct_hits(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run,
    loaders: Mapping[str, tuple[Loader, AffectedDatesFn]],
) -> dict[str, set[dt.date]]:
    """Sync the hit table with the current input files and correct its downstream tables.

    These are the warehouse's existing visitor tables and the daily tables in `loaders`, which maps
    each name to its loader and affected-dates function. Each table rebuilds the dates that the
    changed files can affect, regardless of age, but leaves dates it has not loaded yet to its
    regular run. Hits from a deleted file are removed unless another file contains a duplicate.

    A table that was loaded before its first correction is fully rebuilt once. Returns the stale
    dates found for each table.
    """
    run = run.located(spark)
    audit = run.audit(spark)
    ledger = hit_ledger(spark, run)
    hits = hit_table(spark, run)
    with failures_logged(audit, _JOB_NAME, Mode.CORRECTION), temporary_stages(spark):
        ingest_hits(spark, data_dir, run)
        withdraw_hits(spark, data_dir, run)

    inputs = Inputs.of(data_dir).with_table("hits", hits.path)
    checkpoint_path = run.path(spark, f"_{_JOB_NAME}")
    offsets = json.loads(notes.read_note(spark, checkpoint_path) or "{}")
    stale_days = {}
    steps = _get_existing_visitor_tables(spark, run) | dict(loaders)
    days_by_offset = {
        offset: ledger.days_since(offset)
        for offset in {offsets.get(n, 0) for n in steps}
    }
    for name, (loader, get_affected_days) in steps.items():
        if days := days_by_offset[offsets.get(name, 0)]:
            with failures_logged(audit, name, Mode.CORRECTION), temporary_stages(spark):
                if affected_days := get_affected_days(
                    IncomingBatch.of_days(spark, inputs, run, days, hits.folder_days())
                ):
                    loader(
                        spark,
                        inputs,
                        replace(
                            run,
                            mending=RepairOptions(corrected=frozenset(affected_days)),
                        ),
                    )
                    stale_days[name] = affected_days
        offsets[name] = ledger.entries()
        notes.write_note(spark, checkpoint_path, json.dumps(offsets))
    return stale_days


def _get_existing_visitor_tables(
    spark: SparkSession, run: Run
) -> dict[str, tuple[Loader, AffectedDatesFn]]:
    """Return the correction steps for the visitor tables that exist in the warehouse.

    Other loads read these tables in place of hits, so they must be corrected first.
    """
    loaders = {
        digest.name: digest.load for digest in DIGESTS if digest.is_kept(spark, run)
    }
    if profile_table(spark, run).exists():
        loaders["visitor_profiles"] = visitor_profiles
    return {
        name: (_make_reload_correction(loader), own_days)
        for name, loader in loaders.items()
    }


def _make_reload_correction(loader: Loader) -> Loader:
    def apply_correction(spark: SparkSession, data_dir: DataDir, run: Run) -> DataFrame:
        for days in covering_ranges(run.mending.corrected, _MAX_RELOADS):
            result = loader(
                spark, data_dir, replace(run, mending=RepairOptions(reload=days))
            )
        return result

    return apply_correction
