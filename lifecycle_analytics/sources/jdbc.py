"""Copying the source tables out of a relational database into Parquet.

Connection settings come from the environment (``DB_HOST``, ``DB_PORT``,
``DB_NAME``, ``DB_USER``, ``DB_PASSWORD``) and are passed to the JDBC
reader as options only; they never appear in results or log lines.  Each
table is read in parallel: a numeric or date first column is split into
ranges between its smallest and largest value, and a text first column is
split by hashing it in the database, one predicate per partition.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.schemas import TABLES
from lifecycle_analytics.sources.sinks import publish, read_published

ENV_KEYS = ("DB_HOST", "DB_PORT", "DB_NAME", "DB_USER", "DB_PASSWORD")

# Database tables behind each source table, and the first column to split on.
SNAPSHOT_TABLES = {
    "company": ("public.company", "id"),
    "company_identifiers": ("public.company_identifiers", "company_id"),
    "conversation_counts": ("public.conversations", "account_id"),
    "billing_invoices": ("public.stripe_invoice", "invoice_id"),
}


def connection_from_env(env=os.environ, driver: str = "org.postgresql.Driver") -> dict:
    """JDBC url and properties from the environment; missing keys are an error."""
    missing = [k for k in ENV_KEYS if not env.get(k)]
    if missing:
        raise KeyError(f"set {', '.join(missing)} in the environment")
    return {
        "url": f"jdbc:postgresql://{env['DB_HOST']}:{env['DB_PORT']}/{env['DB_NAME']}",
        "properties": {"user": env["DB_USER"], "password": env["DB_PASSWORD"],
                       "driver": driver},
    }


def hash_predicates(column: str, partitions: int) -> list[str]:
    """One WHERE clause per partition, splitting a text column by its hash.

    The hash loses its sign bit, and rows without a value are in the first slice.
    """
    slices = [f"mod(hashtext({column}) & 2147483647, {partitions}) = {i}" for i in range(partitions)]
    return [f"{slices[0]} OR {column} IS NULL", *slices[1:]]


def sql_literal(value) -> str:
    """A value as SQL text: numbers as they are, all else quoted with quotes doubled."""
    if isinstance(value, bool) or value is None:
        return {True: "TRUE", False: "FALSE", None: "NULL"}[value]
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def bind(query: str, params: dict) -> str:
    """``query`` with each ``:name`` of ``params`` replaced by its value, in one pass.

    What a value holds is never taken for a parameter, nor is a ``::type`` cast.
    """
    return re.sub(r"(?<!:):([A-Za-z_]\w*)",
                  lambda m: sql_literal(params[m[1]]) if m[1] in params else m[0], query)


def read_query(spark: SparkSession, connection: dict, query: str,
               params: dict | None = None) -> DataFrame:
    """The result of one SQL query run by the database, as a DataFrame.

    ``params`` are bound by name (``:name`` in the text) as SQL literals:
    numbers as they are, everything else quoted with quotes doubled, so a
    value can never end the literal.  For large results prefer
    :func:`read_table_ranges`, which reads in parallel.
    """
    text = bind(query, params or {})
    return (spark.read.format("jdbc").option("url", connection["url"])
            .option("query", text).options(**connection["properties"]).load())


def read_table_ranges(spark: SparkSession, connection: dict, table: str, column: str,
                      partitions: int, numeric: bool) -> DataFrame:
    """Read a database table in ``partitions`` parallel slices of ``column``."""
    url, props = connection["url"], connection["properties"]
    if not numeric:
        return spark.read.jdbc(url, table, predicates=hash_predicates(column, partitions),
                               properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=bounds.lo,
                           upperBound=bounds.hi, numPartitions=partitions, properties=props)


def snapshot_database(spark: SparkSession, output: str, partitions: int = 64,
                      connection: dict | None = None) -> DataFrame:
    """Copy the four source tables into typed Parquet tables under ``output``.

    Each table is cast to its declared schema and published whole (nothing
    is deduplicated).  Returns table_name and row_count, counted from the
    published copies.
    """
    connection = connection or connection_from_env()
    counts = []
    for name, (table, column) in SNAPSHOT_TABLES.items():
        schema = TABLES[name]
        numeric = schema[column].dataType.typeName() not in ("string",)
        raw = read_table_ranges(spark, connection, table, column, partitions, numeric)
        typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        publish(typed, f"{output.rstrip('/')}/{name}")
        counts.append((name, read_published(spark, f"{output.rstrip('/')}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
