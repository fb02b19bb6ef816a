"""Streaming jobs over several micro-batches and a restart equal the batch jobs."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from lifecycle_analytics.plans import activation
from lifecycle_analytics.streaming import jobs
from tests.compare import diff_rows, spark_rows


def _arrival_files(source, folder, first, last):
    """Write the conversation rows as one file per ingestion quarter, in order."""
    table = pq.read_table(f"{source}/conversation_counts.parquet")
    quarter = pc.floor(pc.divide(pc.cast(pc.month(table["ingested_at"]), "float64"), 3.01))
    key = pc.add(pc.multiply(pc.year(table["ingested_at"]), 10), pc.cast(quarter, "int64"))
    periods = sorted(set(key.to_pylist()))
    os.makedirs(f"{folder}/conversation_counts.parquet", exist_ok=True)
    for i, p in enumerate(periods[first:last], start=first):
        part = table.filter(pc.equal(key, p))
        pq.write_table(part, f"{folder}/conversation_counts.parquet/part-{i:03d}.parquet")
    return len(periods)


def test_first_activation_over_batches_and_restart(spark, data_root):
    source = f"{data_root}/sf0.001"
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    n = _arrival_files(source, folder, 0, 3)
    jobs.streaming_first_activation(spark, folder, out, max_files_per_trigger=1)
    _arrival_files(source, folder, 3, n)
    got = jobs.streaming_first_activation(spark, folder, out, max_files_per_trigger=2)
    want = activation.first_activation(spark, source)
    assert diff_rows(spark_rows(got), spark_rows(want)) is None


def test_first_activation_from_compacted_month_snapshots(spark, data_root):
    """Snapshots every two batches: later batches read the daily history from month partitions."""
    source = f"{data_root}/odd"
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    n = _arrival_files(source, folder, 0, 4)
    jobs.streaming_first_activation(spark, folder, out, max_files_per_trigger=1, compact_every=2)
    _arrival_files(source, folder, 4, n)
    got = jobs.streaming_first_activation(spark, folder, out, max_files_per_trigger=1,
                                          compact_every=2)
    want = activation.first_activation(spark, source)
    assert diff_rows(spark_rows(got), spark_rows(want)) is None
    assert os.path.isdir(f"{out}/daily_totals/snapshot/_commits")


def test_a_batch_searches_its_history_once(spark, data_root, monkeypatch):
    """The changes and the new state come from one pass over the daily totals."""
    source, read = f"{data_root}/sf0.001", spark.sparkContext.accumulator(0)
    rolling_totals = jobs.act.rolling_totals

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(daily, days):
        rolling = rolling_totals(daily, days)
        return rolling.mapInArrow(count, rolling.schema)

    with monkeypatch.context() as patched:
        patched.setattr(jobs.act, "rolling_totals", counted)
        jobs.streaming_first_activation(spark, source, tempfile.mkdtemp(prefix="stream-"))
    assert read.value == activation.daily_totals(spark, source).count() > 0


def test_daily_totals_over_batches(spark, data_root):
    source = f"{data_root}/sf0.001"
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    _arrival_files(source, folder, 0, None)
    got = jobs.streaming_daily_totals(spark, folder, out, max_files_per_trigger=2)
    want = activation.daily_totals(spark, source)
    assert diff_rows(spark_rows(got), spark_rows(want)) is None


def test_sink_compacts_and_keeps_the_latest_value(spark):
    from lifecycle_analytics.streaming import sink
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    root = tempfile.mkdtemp(prefix="sink-")
    for batch in range(7):
        rows = [(batch % 3, batch), (10 + batch, batch)]
        df = spark.createDataFrame(rows, schema)
        assert sink.append_updates(df, batch, root, ["k"], compact_every=3)
    assert not sink.append_updates(df, 6, root, ["k"], compact_every=3)
    got = dict(sink.current(spark, root, ["k"], schema).collect())
    want = {0: 6, 1: 4, 2: 5, **{10 + b: b for b in range(7)}}
    assert got == want


def test_late_negative_row_moves_activation_later(spark):
    """A late negative total undoes a crossing; an activation before a later change stands."""
    import datetime as dt

    import pyarrow as pa

    from lifecycle_analytics.schemas import CONVERSATION_COUNTS
    from lifecycle_analytics.sources.sinks import read_published

    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    table = f"{folder}/conversation_counts.parquet"
    os.makedirs(table)
    t, d = dt.datetime(2023, 2, 1), dt.date
    deliveries = [
        [(1, d(2023, 1, 1), 400), (1, d(2023, 1, 3), 100), (2, d(2023, 1, 5), 100)],
        [(1, d(2023, 1, 1), -100)],                       # day 1 falls to 300
        [(1, d(2023, 1, 10), 50), (2, d(2023, 1, 4), 300)],
    ]
    schema = spark.createDataFrame([], CONVERSATION_COUNTS).toArrow().schema
    for i, rows in enumerate(deliveries):
        full = [(a, day, n, True, "web", t) for a, day, n in rows]
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in full], schema),
                       f"{table}/part-{i:03d}.parquet")
    got = jobs.streaming_first_activation(spark, folder, out, max_files_per_trigger=1,
                                          compact_every=2)
    assert sorted(tuple(r) for r in got.collect()) == [(1, d(2023, 1, 3)), (2, d(2023, 1, 5))]
    want = activation.first_activation(spark, folder)
    assert diff_rows(spark_rows(got), spark_rows(want)) is None
    moved = read_published(spark, f"{out}/changes/batch-00000001").collect()
    assert [tuple(r) for r in moved] == [(1, d(2023, 1, 3))]


def test_sink_reads_days_from_a_month_partitioned_snapshot(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from lifecycle_analytics.streaming import sink

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("date", T.DateType()),
                           T.StructField("v", T.LongType())])
    root, d = tempfile.mkdtemp(prefix="sink-"), dt.date
    batches = [[(1, d(2023, 1, 31), 1), (1, d(2023, 3, 1), 1)],
               [(1, d(2023, 3, 1), 2), (2, d(2023, 2, 28), 5)],   # snapshot after this batch
               [(2, d(2023, 2, 28), 6), (3, d(2023, 4, 2), 7)]]
    for batch_id, rows in enumerate(batches):
        sink.append_updates(spark.createDataFrame(rows, schema), batch_id, root, ["k", "date"],
                            compact_every=2, month_of="date")
    snapshot = sink.latest_commit(spark, f"{root}/snapshot")
    assert snapshot["partition_by"] == [sink.SNAPSHOT_MONTH]
    got = sorted(tuple(r) for r in sink.current(spark, root, ["k", "date"], schema,
                                                since=d(2023, 2, 28)).collect())
    assert got == [(1, d(2023, 3, 1), 2), (2, d(2023, 2, 28), 6), (3, d(2023, 4, 2), 7)]
    everything = sink.current(spark, root, ["k", "date"], schema)
    assert everything.count() == 4
