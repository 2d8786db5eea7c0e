"""Merged days read like the batches they replace, at any moment; all rows are made up for the tests."""

import datetime as dt

import pytest

from rollcall.sources.sinks import write_json_records
from rollcall.sources.tables import write_table
from rollcall.streaming import day_merges as M
from rollcall.streaming import exactly_once as X

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
TABLES = {"log": None, "state": ["day", "key"]}


def add(spark, state, batch, days=DAYS, after=10):
    places = M.merge_days(spark, state, TABLES, days, batch, after)
    rows = spark.createDataFrame([(batch % 7, batch, d) for d in days], "key long, value long, day date").coalesce(1)
    for name in TABLES:
        M.write_days(rows, f"{state}/{name}", places, batch)


def contents(spark, state):
    log, versions = (M.read_days(spark, f"{state}/{name}", M.day_places(spark, state)) for name in TABLES)
    return (sorted(r.value for r in log.collect()),
            sorted((r.day, r.key, r.value) for r in M.latest(versions, ["day", "key"]).collect()))


def files(spark, state):
    return len(M.read_days(spark, f"{state}/log", M.day_places(spark, state)).inputFiles())


def test_file_counts_stay_level(spark, tmp_path):
    state, counts = str(tmp_path), []
    for batch in range(100):
        add(spark, state, batch, DAYS[:1])
        if batch % 10 == 9:
            counts.append(files(spark, state))
    assert max(counts) <= 12
    log, versions = contents(spark, state)
    assert log == list(range(100)) and versions == sorted((DAYS[0], b % 7, b) for b in range(93, 100))
    current = {f.rpartition("/batch_id")[0].removeprefix("file://") for name in TABLES for f in M.read_days(
        spark, f"{state}/{name}", M.day_places(spark, state)).inputFiles()}
    old = M.replaced(spark, state, list(TABLES))
    assert old and not current & set(old)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_merge_cut_short_changes_nothing(spark, tmp_path, monkeypatch, writes):
    state = str(tmp_path)
    for batch in range(4):
        add(spark, state, batch)
    before, write, left = contents(spark, state), X.write_batch, [writes]

    def stop(*args):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        write(*args)

    monkeypatch.setattr(X, "write_batch", stop)
    with pytest.raises(InterruptedError):
        add(spark, state, 4, DAYS[:1], after=3)
    assert writes == 2 or contents(spark, state) == before and not M.day_places(spark, state)
    monkeypatch.setattr(X, "write_batch", write)
    add(spark, state, 4, DAYS[:1], after=3)
    log, versions = contents(spark, state)
    assert log == sorted([*before[0], 4]) and versions == sorted([*before[1], (DAYS[0], 4, 4)])
    assert set(M.day_places(spark, state)) == {DAYS[0]}


def test_what_a_folder_holds_is_never_replaced(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for write in (write_table, write_json_records):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == ["notes.txt"]
