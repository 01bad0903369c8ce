"""Tests that nightly loads process new files incrementally without losing late-arriving data."""

import os
import random
from pathlib import Path

import pytest

from footfall.jobs.audience.estimates import approx_active_users
from footfall.jobs.audience.profiles import (
    upsert_profiles,
    profile_table,
    read_profiles,
)
from footfall.plans.run import Run
from footfall.sources.tables import Inputs
from footfall.sql_definitions import definition
from tests.support import (
    day,
    make_hit,
    make_hits_df,
    parse_timestamp,
    rows,
    write_file,
)


def corrupt_file_rows(path: Path) -> None:
    """Corrupt a Parquet file's row data, preserving its footer, size and modification time."""
    content = path.read_bytes()
    original_stat = path.stat()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_file_stays_pending_until_load_completes(spark, tmp_path, run):
    inputs = Inputs("", {"hits": str(tmp_path / "in")})
    ledger = run.ledger(spark, "job", "hits")
    write_file(tmp_path / "in" / "0.parquet", "hits", [make_hit(1, "2021-01-04 10:00")])
    with pytest.raises(InterruptedError):
        for _ in ledger.arrivals(inputs):
            raise InterruptedError("made-up stop")
    assert [batch.open(spark, "hits").count() for batch in ledger.arrivals(inputs)] == [
        1
    ]
    assert ledger.unabsorbed(inputs) is None


def test_batches_are_ordered_and_resume_after_last_completed_batch(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr("footfall.sources.landing.FILES_AT_ONCE", 2)
    inputs = Inputs("", {"hits": str(tmp_path / "in")})
    ledger = run.ledger(spark, "job", "hits")
    for i in range(5):
        write_file(
            tmp_path / "in" / f"{i}.parquet", "hits", [make_hit(i, "2021-01-04 10:00")]
        )

    def get_hit_ids(batch):
        return [hit_id for (hit_id,) in rows(batch.open(spark, "hits"), "hit_id")]

    batches = ledger.arrivals(inputs)
    assert [get_hit_ids(next(batches)), get_hit_ids(next(batches))] == [[0, 1], [2, 3]]
    assert set(get_hit_ids(ledger.unabsorbed(inputs))) >= {2, 3, 4}
    assert [get_hit_ids(batch) for batch in ledger.arrivals(inputs)] == [[2, 3], [4]]


def test_uncommitted_file_is_reported_when_removed_and_new_when_restored(
    spark, tmp_path, run
):
    ledger = run.ledger(spark, "job", "hits", "date(ts)")
    with_file, without_file = (
        Inputs("", {"hits": str(tmp_path / name)}) for name in ("in", "other")
    )
    write_file(
        tmp_path / "in" / "0",
        "hits",
        [make_hit(n, f"2021-01-0{n} 10:00") for n in (4, 6)],
    )
    write_file(tmp_path / "other" / "0", "hits", [])
    dates = [day("2021-01-04"), day("2021-01-06")]

    next(ledger.arrivals(with_file))
    assert next(ledger.departures(without_file)) == dates
    assert len(list(ledger.arrivals(with_file))) == 1 and not list(
        ledger.departures(with_file)
    )
    assert list(ledger.departures(without_file)) == [dates] and not list(
        ledger.departures(without_file)
    )
    assert ledger.unabsorbed(with_file)


def test_incremental_sketches_match_full_load_after_long_gap_and_late_hit(
    spark, tmp_path, run
):
    inputs = Inputs("", {"hits": str(tmp_path / "in")})
    march_hits = [make_hit(n, f"2021-03-{n} 10:00", user_id=n) for n in range(10, 32)]
    late_hit = make_hit(
        99, "2021-03-20 10:00", user_id=99, received_at=parse_timestamp("2021-03-29")
    )
    write_file(tmp_path / "in" / "0.parquet", "hits", march_hits[:15])
    approx_active_users(spark, inputs, Run(day("2021-03-25"), run.warehouse))
    write_file(tmp_path / "in" / "1.parquet", "hits", [*march_hits[10:], late_hit])
    incremental_rows = rows(approx_active_users(spark, inputs, run))
    assert incremental_rows == rows(approx_active_users(spark, inputs))
    assert len(incremental_rows) == 22 and incremental_rows[-1][2:] == (1, 23, 23)


def test_profile_upsert_counts_tied_and_out_of_order_hits_once(spark, run):
    table = profile_table(spark, run)
    watermark = parse_timestamp("2021-01-05 10:00")
    tied_hit = make_hit(
        2, "2021-01-05 09:00", page_path="/second", received_at=watermark
    )
    earlier_hit = make_hit(
        3,
        "2021-01-04 09:00",
        page_path="/first",
        received_at=parse_timestamp("2021-01-05 09:59"),
    )
    for batch in (
        [make_hit(1, watermark, page_path="/third")],
        [tied_hit, earlier_hit],
        [tied_hit, earlier_hit],
    ):
        upsert_profiles(table, make_hits_df(spark, batch))
    assert rows(read_profiles(table), "hits", "first_page_path") == [(3, "/first")]
