"""Tests that a context or load cleans up its own staged files and leaves others intact."""

from concurrent.futures import ThreadPoolExecutor

from footfall.plans.nightly import run_loads
from footfall.session import staged, temporary_stages
from footfall.sinks.files import exists


def staged_file(spark) -> str:
    (path,) = staged(spark.range(3, numPartitions=1), "numbers").inputFiles()
    return path


def test_temporary_stages_removes_only_its_own_files(spark):
    with temporary_stages(spark):
        outer = staged_file(spark)
        with temporary_stages(spark), ThreadPoolExecutor() as pool:
            inner = staged_file(spark)
            from_other_thread = pool.submit(staged_file, spark).result()
        later = staged_file(spark)
        assert [exists(spark, path) for path in (outer, inner, later)] == [
            True,
            False,
            True,
        ]
    assert [exists(spark, path) for path in (outer, later, from_other_thread)] == [
        False,
        False,
        True,
    ]


def test_failed_load_cleans_up_staged_files(spark, run):
    paths = []

    def failing_load(spark, data_dir, run):
        paths.append(staged_file(spark))
        raise InterruptedError("made-up stop")

    assert run_loads(spark, "", run, ["job"], {"job": failing_load}) == ["job"]
    assert [exists(spark, path) for path in paths] == [False]
