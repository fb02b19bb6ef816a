"""Published outputs: reruns replace them, quarantine accounts for every row."""

import tempfile

from pyspark.sql import functions as F

from lifecycle_analytics.plans import loads, reports
from lifecycle_analytics.sources.sinks import latest_commit, publish, read_published
from lifecycle_analytics.sources.tables import SchemaMismatch, read_table


def test_rerun_replaces_never_appends(spark):
    path = tempfile.mkdtemp(prefix="publish-") + "/table"
    publish(spark.range(5), path)
    publish(spark.range(3), path)
    assert read_published(spark, path).count() == 3
    assert latest_commit(spark, path)["version"] == 2


def test_empty_partitioned_table_keeps_its_schema(spark):
    path = tempfile.mkdtemp(prefix="publish-") + "/table"
    empty = spark.range(0).withColumn("month", F.lit("2023-01-01").cast("date"))
    publish(empty, path, partition_by=["month"])
    back = read_published(spark, path)
    assert back.count() == 0 and back.columns == ["id", "month"]


def test_quarantine_plus_clean_equals_input(spark, data_root):
    source = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="load-")
    clean = loads.load_conversation_counts(spark, source, out)
    bad = read_published(spark, f"{out}/quarantine")
    raw = read_table(spark, source, "conversation_counts")
    assert clean.count() + bad.count() == raw.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null_account_id", "null_date"}
    loads.load_conversation_counts(spark, source, out)
    assert read_published(spark, f"{out}/conversation_counts").count() == clean.count()


def test_report_rerun_gives_same_rows(spark, data_root):
    out = tempfile.mkdtemp(prefix="report-")
    first = sorted(reports.success_rate_report(spark, f"{data_root}/sf0.001", out).collect())
    again = sorted(reports.success_rate_report(spark, f"{data_root}/sf0.001", out).collect())
    assert first == again and len(first) == 8


def test_declared_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="badschema-")
    spark.range(3).selectExpr("cast(id as string) as id", "'x' as name",
                              "'p' as associated_partner", "current_date() as close_date") \
        .write.parquet(f"{folder}/company.parquet")
    try:
        read_table(spark, folder, "company")
    except SchemaMismatch as err:
        assert "id is string" in str(err)
    else:
        raise AssertionError("a string id must be rejected")


def test_csv_report_round_trip(spark):
    from decimal import Decimal
    path = tempfile.mkdtemp(prefix="publish-") + "/report"
    df = spark.createDataFrame([("2023-01", Decimal("1.50"), None)],
                               "cohort string, m1 decimal(38,2), m2 decimal(38,2)")
    publish(df, path, fmt="csv")
    assert read_published(spark, path).collect() == df.collect()


def test_command_line_lists_every_job():
    from lifecycle_analytics.cli import jobs
    names = jobs()
    assert {"activation_report", "cohort_matrix", "streaming_daily_totals",
            "billing_linked_company_groups"} <= set(names)


def test_partition_commits_carry_untouched_partitions_and_refuse_a_taken_version(spark):
    import json
    import os

    import pytest

    from lifecycle_analytics.sources.sinks import COMMITS, partition_name, publish_partitions

    path = tempfile.mkdtemp(prefix="parts-")
    rows = spark.createDataFrame([(1, 10, "a"), (2, 11, "b"), (3, None, "c")],
                                 "k int, p int, v string")
    publish_partitions(rows, path, "p", [])
    publish_partitions(spark.createDataFrame([(4, 10, "d")], "k int, p int, v string"), path, "p",
                       [partition_name("p", 10)])
    assert sorted(tuple(r) for r in read_published(spark, path).collect()) == [
        (2, "b"), (3, "c"), (4, "d")]
    assert sorted(tuple(r) for r in read_published(
        spark, path, [partition_name("p", None)]).collect()) == [(3, "c")]
    # Another writer commits version 3 while this one still builds on version 2.
    taken = {**latest_commit(spark, path), "version": 3}
    with open(os.path.join(path, COMMITS, "00000003.json"), "w") as f:
        json.dump(taken, f)
    import lifecycle_analytics.sources.sinks as sinks
    with pytest.raises(RuntimeError):
        sinks._commit(spark, path, 3, {"data": "elsewhere"}, retry=False)


def test_a_half_written_commit_is_passed_over(spark):
    """A commit file cut short, as a job killed midway leaves it."""
    path = tempfile.mkdtemp(prefix="publish-") + "/table"
    publish(spark.range(5), path)
    for number, text in ((2, ""), (3, '{"data": "')):
        with open(f"{path}/_commits/{number:08d}.json", "w") as f:
            f.write(text)
    assert read_published(spark, path).count() == 5
    publish(spark.range(3), path)
    assert read_published(spark, path).count() == 3


def test_a_failing_write_is_an_error_not_a_taken_version(spark):
    import pytest
    from py4j.protocol import Py4JJavaError

    from lifecycle_analytics.sources.sinks import _create_text

    path = tempfile.mkdtemp(prefix="publish-") + "/file"
    assert _create_text(spark, path, "x") and not _create_text(spark, path, "y")
    with pytest.raises(Py4JJavaError):
        _create_text(spark, f"{path}/below-a-file.json", "x")


def test_partitioned_writes_make_few_files(spark):
    import glob

    path = tempfile.mkdtemp(prefix="publish-") + "/table"
    rows = spark.range(16_000, numPartitions=16).withColumn("month", F.col("id") % 12)
    publish(rows, path, partition_by=["month"])
    assert len(glob.glob(f"{path}/data/*/month=*/*.parquet")) <= 24
