"""Incremental merges equal the batch result, and restarts add rows exactly once."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from lifecycle_analytics.operators import quality
from lifecycle_analytics.plans import activation, maintenance
from lifecycle_analytics.sources.tables import read_table
from tests.compare import diff_rows, spark_rows


def test_incremental_daily_totals_survive_a_restart(spark, data_root):
    source = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="incremental-")
    maintenance.incremental_daily_totals(spark, source, out, max_batches=3)
    merged = maintenance.incremental_daily_totals(spark, source, out)
    assert diff_rows(spark_rows(merged), spark_rows(activation.daily_totals(spark, source))) is None
    again = maintenance.incremental_daily_totals(spark, source, out)
    assert again.count() == merged.count()


def _deliveries(source, folder, parts=4):
    """Write the invoice rows as ``parts`` delivered files, in file order."""
    table = pq.read_table(f"{source}/billing_invoices.parquet")
    os.makedirs(f"{folder}/billing_invoices.parquet")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step),
                       f"{folder}/billing_invoices.parquet/part-{i:03d}.parquet")


def test_upsert_invoices_never_double(spark, data_root):
    source = f"{data_root}/odd"
    folder, out = tempfile.mkdtemp(prefix="deliveries-"), tempfile.mkdtemp(prefix="upsert-")
    _deliveries(source, folder)
    maintenance.upsert_invoices(spark, folder, out, max_batches=2, files_per_batch=1)
    table = maintenance.upsert_invoices(spark, folder, out)
    want = quality.distinct_invoices(read_table(spark, source, "billing_invoices"))
    assert diff_rows(spark_rows(table), spark_rows(want)) is None
    assert maintenance.upsert_invoices(spark, folder, out).count() == table.count()


def test_upsert_of_a_single_file_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="upsert-")
    table = maintenance.upsert_invoices(spark, source, out)
    want = quality.distinct_invoices(read_table(spark, source, "billing_invoices"))
    assert diff_rows(spark_rows(table), spark_rows(want)) is None


def test_a_late_batch_rewrites_only_its_months(spark):
    """Rows ingested in a later quarter touch old months; the other months stay in place.

    A row without a day has no daily total and creates no partition.
    """
    import datetime as dt

    from lifecycle_analytics.schemas import CONVERSATION_COUNTS
    from lifecycle_analytics.sources.sinks import latest_commit

    source, out = tempfile.mkdtemp(prefix="late-source-"), tempfile.mkdtemp(prefix="late-")
    first, later = dt.datetime(2023, 2, 1, 8), dt.datetime(2023, 5, 3, 9)
    rows = [(1, dt.date(2023, 1, 5), 10, True, "web", first),
            (1, dt.date(2023, 2, 7), 20, False, "web", first),
            (2, dt.date(2023, 3, 9), None, True, "chat", first),
            (3, None, 4, True, "web", first),
            (1, dt.date(2023, 1, 5), 5, True, "web", later),
            (2, dt.date(2023, 3, 9), 7, True, "chat", later),
            (2, dt.date(2023, 3, 9), 1, False, "chat", later)]
    spark.createDataFrame(rows, CONVERSATION_COUNTS).write.parquet(
        f"{source}/conversation_counts.parquet")
    merged = maintenance.incremental_daily_totals(spark, source, out)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, dt.date(2023, 1, 5), 15), (1, dt.date(2023, 2, 7), 20),
                   (2, dt.date(2023, 3, 9), 8)]
    target = f"{out}/daily_totals"
    commits = [n for n in os.listdir(f"{target}/_commits") if n[0].isdigit()]
    assert len(commits) == 2
    parts = latest_commit(spark, target)["partitions"]
    assert sorted(parts) == ["day_month=202301", "day_month=202302", "day_month=202303"]
    newest = "/" + latest_commit(spark, target)["data"].rsplit("/", 1)[-1] + "/"
    assert {n for n, folder in parts.items() if newest in folder} == {
        "day_month=202301", "day_month=202303"}


def test_a_redelivered_invoice_moves_month(spark):
    """An id delivered again with another sent date leaves its old month; nothing doubles."""
    import datetime as dt
    from decimal import Decimal

    import pyarrow as pa

    folder, out = tempfile.mkdtemp(prefix="moved-"), tempfile.mkdtemp(prefix="moved-out-")
    table = f"{folder}/billing_invoices.parquet"
    os.makedirs(table)
    schema = pa.schema([("invoice_id", pa.string()), ("company_id", pa.string()),
                        ("sent_date", pa.date32()), ("amount", pa.decimal128(18, 2))])
    deliveries = [
        [("a", "x", dt.date(2023, 1, 9), Decimal("1.00")),
         ("b", "y", dt.date(2023, 2, 9), Decimal("2.00")),
         ("c", "y", None, Decimal("3.00"))],
        [("a", "x", dt.date(2023, 2, 1), Decimal("7.00")),   # replaced by the next row
         ("a", "x", dt.date(2023, 3, 1), Decimal("4.00")),   # moved from January to March
         ("c", "y", dt.date(2023, 2, 1), Decimal("5.00"))],  # dated at last
        [("b", "y", dt.date(2023, 2, 9), Decimal("2.00"))],  # an identical copy
    ]
    for i, rows in enumerate(deliveries):
        columns = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                schema=schema), f"{table}/part-{i:03d}.parquet")
    got = maintenance.upsert_invoices(spark, folder, out, files_per_batch=1)
    together = maintenance.upsert_invoices(spark, folder, tempfile.mkdtemp(prefix="moved-all-"))
    assert sorted(tuple(r) for r in together.collect()) == sorted(tuple(r) for r in got.collect())
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "x", dt.date(2023, 3, 1), Decimal("4.00")),
        ("b", "y", dt.date(2023, 2, 9), Decimal("2.00")),
        ("c", "y", dt.date(2023, 2, 1), Decimal("5.00"))]
    first = maintenance.upsert_invoices(spark, folder, tempfile.mkdtemp(prefix="moved-cut-"),
                                        max_batches=1, files_per_batch=1)
    assert first.count() == 3


def _conversations(spark, folder, rows):
    """Append conversation rows (account, day, total, ingestion time) to a table of part files."""
    from lifecycle_analytics.schemas import CONVERSATION_COUNTS

    full = [(a, day, n, True, "web", t) for a, day, n, t in rows]
    spark.createDataFrame(full, CONVERSATION_COUNTS).coalesce(1).write.mode("append").parquet(
        f"{folder}/conversation_counts.parquet")


def test_rows_of_the_same_quarter_arrive_after_a_run(spark):
    """An empty first run, then two deliveries within one ingestion quarter."""
    import datetime as dt

    folder, out = tempfile.mkdtemp(prefix="quarter-"), tempfile.mkdtemp(prefix="quarter-out-")
    day = dt.date(2023, 1, 2)
    _conversations(spark, folder, [])
    assert maintenance.incremental_daily_totals(spark, folder, out).count() == 0
    _conversations(spark, folder, [(1, day, 5, dt.datetime(2023, 1, 3, 8))])
    assert maintenance.incremental_daily_totals(spark, folder, out).count() == 1
    _conversations(spark, folder, [(1, day, 2, dt.datetime(2023, 2, 3)), (2, day, 4, dt.datetime(2023, 3, 3))])
    got = maintenance.incremental_daily_totals(spark, folder, out)
    assert sorted(tuple(r) for r in got.collect()) == [(1, day, 7), (2, day, 4)]


def test_invoices_in_subfolders_and_replaced_in_place(spark):
    import datetime as dt
    from decimal import Decimal

    from lifecycle_analytics.schemas import BILLING_INVOICES

    folder, out = tempfile.mkdtemp(prefix="nested-"), tempfile.mkdtemp(prefix="nested-out-")
    schema = spark.createDataFrame([], BILLING_INVOICES).toArrow().schema

    def deliver(name, *rows):
        path = f"{folder}/billing_invoices.parquet/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        full = [dict(zip(schema.names, (i, "x", dt.date(2023, 1, 9), Decimal(n)))) for i, n in rows]
        pq.write_table(pa.Table.from_pylist(full, schema), path)

    deliver("a/part-0.parquet", ("i1", 1))
    deliver("b/c/part-0.parquet", ("i2", 2))
    assert maintenance.upsert_invoices(spark, folder, out).count() == 2
    deliver("a/part-0.parquet", ("i1", 5), ("i3", 3))
    got = {r.invoice_id: int(r.amount) for r in maintenance.upsert_invoices(spark, folder, out).collect()}
    assert got == {"i1": 5, "i2": 2, "i3": 3}
    deliver("a/part-0.parquet", ("i9", 9))
    fresh = maintenance.upsert_invoices(spark, folder)     # no output named: answers for the files given
    assert {r.invoice_id for r in fresh.collect()} == {"i2", "i9"}


def test_a_restart_in_another_time_zone_adds_each_row_once(spark, data_root, monkeypatch):
    import time
    source, out = f"{data_root}/odd", tempfile.mkdtemp(prefix="incremental-")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone, batches in [("America/New_York", 3), ("Asia/Tokyo", 2), ("UTC", None)]:
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            spark.conf.set("spark.sql.session.timeZone", zone)
            merged = maintenance.incremental_daily_totals(spark, source, out, max_batches=batches)
    finally:
        monkeypatch.undo()
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", before)
    assert diff_rows(spark_rows(merged), spark_rows(activation.daily_totals(spark, source))) is None


def test_files_beside_and_in_subfolders_are_read(spark, data_root):
    from lifecycle_analytics.streaming import jobs
    table = pq.read_table(f"{data_root}/odd/conversation_counts.parquet")
    folder = tempfile.mkdtemp(prefix="subfolders-")
    os.makedirs(f"{folder}/conversation_counts.parquet/day=1/more")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/conversation_counts.parquet/a.parquet")
    pq.write_table(table.slice(half), f"{folder}/conversation_counts.parquet/day=1/more/b.parquet")
    assert read_table(spark, folder, "conversation_counts").count() == table.num_rows
    want = spark_rows(activation.daily_totals(spark, f"{data_root}/odd"))
    assert diff_rows(spark_rows(jobs.streaming_daily_totals(spark, folder)), want) is None
