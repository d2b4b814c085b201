"""Stored tables: stopped writes, and loads in any split and order. All rows are made up for the tests."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ingest, streaks, user_fields
from ledgerloom.sources.sinks import merge, upsert
from ledgerloom.sources.stored import StoredTable, read_stored
from ledgerloom.sources.tables import SCHEMAS

D = dt.date


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def table(spark, tmp_path):
    t = StoredTable(spark, str(tmp_path / "t"), "day")
    t.replace(spark.createDataFrame([(1, D(2023, 1, 1)), (2, D(2023, 1, 2)), (3, None)], "id int, day date"))
    return t


def test_only_touched_partitions_change(spark, table):
    table.replace(spark.createDataFrame([(9, D(2023, 1, 2))], "id int, day date"))
    assert [x[0] for x in rows_of(table.read())] == [1, 3, 9]
    merge(table, spark.createDataFrame([(9, D(2023, 1, 2)), (4, None)], "id int, day date"))
    upsert(table, spark.createDataFrame([(1, D(2023, 1, 1)), (5, D(2023, 1, 1))], "id int, day date"), ["id"])
    assert [x[0] for x in rows_of(table.read())] == [1, 3, 4, 5, 9]
    assert rows_of(table.read(["2023-01-02"])) == [(9, D(2023, 1, 2))]


@pytest.mark.parametrize("stop", ["while writing rows", "before the pointer", "inside the pointer"])
def test_a_stopped_write_leaves_the_table(spark, table, monkeypatch, stop):
    before = rows_of(table.read())
    new = spark.createDataFrame([(7, D(2023, 1, 1))], "id int, day date")
    if stop == "while writing rows":
        with pytest.raises(Exception):
            table.replace(new.withColumn("id", F.expr("cast(raise_error('stopped') as int)")))
    elif stop == "before the pointer":
        with monkeypatch.context() as m:
            m.setattr(StoredTable, "_point", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                table.replace(new)
    else:
        with open(os.path.join(table.path, "_versions", "000000000002"), "w") as f:
            f.write('{"schema": {"ty')
    assert rows_of(read_stored(spark, table.path)) == before
    merge(table, new)
    assert rows_of(read_stored(spark, table.path)) == sorted(before + rows_of(new), key=str)


def test_a_reader_keeps_its_version(spark, table):
    held = table.read()
    merge(table, spark.createDataFrame([(7, D(2023, 1, 1))], "id int, day date"))
    assert held.count() == 3 and table.read().count() == 4


def test_small_writes_clean_up_after_themselves(spark, tmp_path):
    t = StoredTable(spark, str(tmp_path / "t"), "day")
    for i in range(4):
        merge(t, spark.createDataFrame([(i, D(2023, 1, 1))], "id int, day date"), level=False, tidy=True)
    assert t.read().count() == 4 and len([x for x in os.listdir(t.path) if x.startswith("data-")]) == 1


VERSIONS = [(1, "CMPN", "A", None, D(2023, 1, 1)), (1, "CMPN", "A ", None, D(2023, 3, 1)), (1, "CMPN", "B", None, D(2023, 2, 1)),
            (1, "CMPN", "A", None, D(2023, 4, 1)), (1, "CMPN", None, "x", D(2023, 4, 1)), (2, "CMPN", "A", None, D(2023, 1, 1))]


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (5, 4, 3, 2, 1, 0), (1, 3, 0, 2, 5, 4)])
def test_field_history_in_any_order(spark, tmp_path, order):
    schema = "account long, field_code string, field_value string, expiration_text string, begin_date date"
    batches = [[VERSIONS[i] for i in order[:3]], [VERSIONS[i] for i in order[3:]], [VERSIONS[order[0]]]]
    for i, batch in enumerate(batches):
        got = user_fields.merge_versions(spark, spark.createDataFrame(batch, schema), str(tmp_path / "h"), buckets=3)
    assert [(r[0], r[2], r[4], r[5], r[6]) for r in rows_of(got)] == [
        (1, "A", D(2023, 1, 1), D(2023, 2, 1), False), (1, "A", D(2023, 3, 1), None, True), (1, "B", D(2023, 2, 1), D(2023, 3, 1), False),
        (2, "A", D(2023, 1, 1), None, True)]


def panel(spark, months):
    rows = [{"account": i, "run_date": day, "close_code": 1} for day, n in months for i in range(n)]
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS["loan_month"].fieldNames()) for r in rows], SCHEMAS["loan_month"])


def test_months_loaded_one_by_one(spark, tmp_path):
    months = [(D(2023, 1, 31), 10), (D(2023, 2, 28), 2), (D(2023, 3, 31), 2), (D(2023, 3, 15), 1), (D(2023, 4, 15), 1)]
    for n, seed in enumerate((None, 1)):
        order = months if seed is None else random.Random(seed).sample(months, len(months))
        target = str(tmp_path / str(n))
        for month in order:
            ingest.load_months(spark, panel(spark, [month]), target)
        log = {r["run_date"]: (r["rows"], r["sharp_drop"]) for r in ingest.panel_load_log(spark, target).collect()}
        assert log == {D(2023, 1, 31): (10, False), D(2023, 2, 28): (2, True), D(2023, 3, 31): (2, False)}
        assert read_stored(spark, target).count() == 14
        assert {r["run_date"] for r in spark.read.parquet(target + "_rejected").collect()} == {D(2023, 3, 15), D(2023, 4, 15)}


def test_a_stopped_load_resumes(spark, tmp_path, monkeypatch):
    target, rows = str(tmp_path / "p"), panel(spark, [(D(2023, m, 1) - dt.timedelta(1), m) for m in range(2, 8)])
    writes, own = [], StoredTable.replace
    def replace(self, *a, **b):
        writes.append(self.path)
        if len(writes) == 4:
            raise RuntimeError("stopped")
        own(self, *a, **b)
    monkeypatch.setattr(StoredTable, "replace", replace)
    with pytest.raises(RuntimeError):
        ingest.load_months(spark, rows, target, months_per_job=2)
    assert read_stored(spark, target).count() == 2 + 3 + 4 + 5
    ingest.load_months(spark, rows, target, months_per_job=2)
    assert read_stored(spark, target).count() == rows.count() and writes[4:] == [target, target + "_log"] * 2


def test_the_stored_roll_rate_report_lies_by_run_date(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for months in (8, 3):
        got = streaks.publish_roll_rate_report(spark, base, str(tmp_path), months=months)
    stored = StoredTable(spark, f"{tmp_path}/report_month=2023-12-31", "run_date")
    assert sorted(stored.version()["folders"]) == ["2023-10-31", "2023-11-30", "2023-12-31"]
    assert rows_of(got) == rows_of(streaks.roll_rate_report(spark, base, months=3))


@pytest.mark.parametrize("level", [True, False])
def test_partitions_are_named_after_the_shuffle(spark, tmp_path, level):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 29)), (3, None), (4, None), (1, dt.date(2024, 1, 31))], "id int, month date")
    table = StoredTable(spark, str(tmp_path / "t"), "month")
    named, shuffled = table.named(rows, level)._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "_part" in named and "_part" not in shuffled
    table.replace(rows, level=level)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert set(table.version()["folders"]) == {"2024-01-31", "2024-02-29", "none"}
