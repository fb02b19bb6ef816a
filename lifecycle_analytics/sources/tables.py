"""Typed reads of the source tables from a folder of Parquet tables.

A source folder holds one Parquet table per name, ``<name>.parquet`` (a file
or a folder of part files, also in subfolders).  Each read checks the files' own schema against
the declared one and then reads with the declared schema, so column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lifecycle_analytics.schemas import TABLES
from lifecycle_analytics.sources.sinks import filesystem


class SchemaMismatch(ValueError):
    """A table's stored schema does not match its declared schema."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Every declared column must be stored, with the same type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Stored schemas already checked, per application, path and file state.
_CHECKED: set[tuple] = set()


def _file_state(spark: SparkSession, path: str) -> tuple:
    """(length, modification time) of ``path`` from one status call.

    One call, not a listing: a table of many files is listed once, by the
    read itself.
    """
    fs, jvm = filesystem(spark, path)
    status = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(path))
    return status.getLen(), status.getModificationTime()


def read_table(spark: SparkSession, source: str, name: str, validate: bool = True,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``source`` with its declared schema.

    With ``validate`` the stored schema is checked first; a check is reused
    while the table's path keeps its length and modification time.
    """
    schema = schema or TABLES[name]
    path = table_path(source, name)
    if validate:
        key = (spark.sparkContext.applicationId, path, schema.json(),
               _file_state(spark, path))
        if key not in _CHECKED:
            check_schema(spark.read.option("recursiveFileLookup", "true").parquet(path).schema, schema, name)
            _CHECKED.add(key)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


class Tables:
    """The source tables of one folder, each read once per job on demand."""

    def __init__(self, spark: SparkSession, source: str, validate: bool = True):
        self.spark = spark
        self.source = source
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source, name, self.validate)
        return self._frames[name]

    @property
    def company(self) -> DataFrame:
        return self["company"]

    @property
    def company_identifiers(self) -> DataFrame:
        return self["company_identifiers"]

    @property
    def conversation_counts(self) -> DataFrame:
        return self["conversation_counts"]

    @property
    def billing_invoices(self) -> DataFrame:
        return self["billing_invoices"]

    @property
    def success_offsets(self) -> DataFrame:
        return self["success_offsets"]

    @property
    def monthly_adjustments(self) -> DataFrame:
        return self["monthly_adjustments"]
