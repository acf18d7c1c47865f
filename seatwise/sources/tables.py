"""Stored registrar tables: read with explicit schemas, written as new versions.

Parquet tables are never updated in place: every change produces new
DataFrames that are written to a fresh folder, so a failed or stopped job
never leaves a half-changed table behind and earlier versions stay readable.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from seatwise import schemas

# Catalog tables are small; repeated copies of a row are removed on read.
# Students and enrollments grow with the data, hold no repeated row and are
# read as they are.
_DEDUPED_ON_READ = ("courses", "course_offerings", "prerequisites")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    if name in _DEDUPED_ON_READ:
        df = df.distinct()
    return df


@dataclass(frozen=True)
class Tables:
    """The five stored registrar tables as DataFrames."""

    students: DataFrame
    courses: DataFrame
    course_offerings: DataFrame
    prerequisites: DataFrame
    enrollments: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.TABLES}


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in schemas.TABLES})


def empty_tables(spark: SparkSession) -> Tables:
    """Five empty typed tables (a fresh registrar database)."""
    return Tables(**{name: spark.createDataFrame([], schema)
                     for name, schema in schemas.TABLES.items()})


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table to ``root/name.parquet``; refuses to overwrite."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def for_storage(name: str, df: DataFrame) -> DataFrame:
    """Lay out a table's rows for writing.

    Enrollments are range-partitioned by term and student (so no single
    task writes a whole term) and sorted inside each file, so term and
    student filters prune files by their min/max statistics.
    """
    if name != "enrollments":
        return df
    return (df.repartitionByRange("term_code", "student_id")
            .sortWithinPartitions("term_code", "student_id", "course_id"))


def save_tables(tables: Tables, root: str, names: list[str] | None = None) -> None:
    """Write the given tables (default: all five) into a new version folder."""
    for name, df in tables.as_dict().items():
        if names is None or name in names:
            write_table(for_storage(name, df), root, name)
