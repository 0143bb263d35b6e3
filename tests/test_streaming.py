import os
import shutil
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.plans.availability import half_day_capacity
from slotwise.plans.slots import resolve_slots
from slotwise.plans.streaming_jobs import provider_day_fill_stream, slot_resolution_stream
from slotwise.sources.tables import load_scheduling
from slotwise.streaming.dates import PeriodRecompute


def split_files(source, folder, parts, repeat_first=True):
    """Cut the stored booking table into shuffled files; the first part is delivered twice."""
    table = pq.read_table(os.path.join(source, "appointment.parquet"))
    order = list(range(table.num_rows))[::-1]
    table = table.take(order)
    step = -(-table.num_rows // parts)
    names = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    if repeat_first:
        pq.write_table(table.slice(0, step), os.path.join(folder, "part-999-again.parquet"))
    return names


def same(a, b):
    cols = a.columns
    def types(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert types(a) == types(b.select(*cols))
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_slot_stream_equals_batch_after_restart(spark, small, scratch):
    files = os.path.join(scratch, "incoming")
    split_files(small, files, 4)
    folder = os.path.join(scratch, "state")
    slot_resolution_stream(spark, small, files=files, folder=folder, files_per_batch=2)
    # A second run over the same folder resumes and changes nothing.
    got = slot_resolution_stream(spark, small, files=files, folder=folder, files_per_batch=2)
    same(resolve_slots(spark, small), got)


def test_capacity_stream_takes_late_files(spark, small, scratch):
    files, late, folder = (os.path.join(scratch, name) for name in ("incoming", "late", "state"))
    names = split_files(small, late, 3)
    os.mkdir(files)
    shutil.move(names[0], files)
    provider_day_fill_stream(spark, small, files=files, folder=folder)
    first = pq.read_table(files).num_rows
    for name in os.listdir(late):
        shutil.copy(os.path.join(late, name), files)
    got = provider_day_fill_stream(spark, small, files=files, folder=folder)
    same(half_day_capacity(spark, small), got)
    # The second pass stored the late rows alone, and a third finds nothing to do.
    assert pq.read_table(f"{folder}/history/batch/1").num_rows == pq.read_table(late).num_rows
    assert pq.read_table(f"{folder}/history/batch/0").num_rows == first
    same(got, provider_day_fill_stream(spark, small, files=files, folder=folder))
    assert sorted(os.listdir(f"{folder}/history/batch")) == ["0", "1"]


def test_history_is_compacted_and_emptied_periods_go(spark, small, scratch):
    tables = load_scheduling(spark, small)
    kept = {"low": 0}

    def compute(found):
        return found.appointment.groupBy("appointmentdate").agg(F.count_distinct("appointmentid").alias("n")).where(F.col("n") > kept["low"])

    sink = PeriodRecompute(tables, scratch + "/history", scratch + "/output", compute, ["appointmentdate", "n"], compact_every=2)
    parts = tables.appointment.randomSplit([1.0] * 5, seed=1)
    for number, part in enumerate(parts):
        sink(part, number)
    # Batch 4 comes again after a failure, with a row twice.
    sink(parts[4].union(parts[4].limit(1)), 4)
    days = tables.appointment.groupBy("appointmentdate").agg(F.count_distinct("appointmentid").alias("n"))
    same(days, spark.read.parquet(scratch + "/output").select("appointmentdate", "n"))
    base = spark.read.parquet(scratch + "/history/base/4")
    assert base.count() == reduce(DataFrame.union, parts[:4]).select("appointmentid").distinct().count()
    kept["low"] = 10**9
    sink(parts[0], 5)
    months = [r[0] for r in parts[0].select(F.trunc("appointmentdate", "month")).distinct().collect()]
    left = spark.read.parquet(scratch + "/output").where(F.trunc("appointmentdate", "month").isin(months))
    assert left.count() == 0
