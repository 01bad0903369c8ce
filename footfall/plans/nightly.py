"""Run multiple loads by name against a single warehouse."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.run import Run
from footfall.plans.target import LoadAbortedError, failures_logged
from footfall.session import temporary_stages
from footfall.sinks.audit import Mode
from footfall.sources.tables import DataDir

Loader = Callable[[SparkSession, DataDir, Run], DataFrame]

_log = logging.getLogger(__name__)


def run_loads(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run,
    names: Iterable[str],
    loaders: Mapping[str, Loader],
) -> list[str]:
    """Run the named loads in order and return the names of those that failed.

    Failures and unknown names are written to the audit log and do not stop the remaining loads.
    """
    run, failed = run.located(spark), []
    for name in names:
        try:
            with failures_logged(
                run.audit(spark), name, Mode.DISPATCH
            ), temporary_stages(spark):
                if name not in loaders:
                    raise ValueError("there is no load of this name")
                loaders[name](spark, run.screened(spark, data_dir), run)
        except LoadAbortedError as error:
            _log.error("%s", error)
            failed.append(name)
        else:
            _log.info("%s is up to date", name)
    return failed
