"""Stores of tables and logs whose changes are published together.

A store is a folder on a shared file system.  A change is first written as a
draft into a folder of its own.  Publishing adds a numbered manifest that names
the folder of every current table and of the change's logs, so readers see
all of a change or nothing: a stop before the manifest leaves the store as it
was.  Two changes that start from the same version cannot both be published.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise import schemas
from seatwise.sources import fs
from seatwise.sources.tables import Tables, for_storage


@dataclass(frozen=True)
class Version:
    """One published state: where each table and each log of the last change lies."""
    spark: SparkSession
    number: int
    tables: dict[str, dict]
    logs: dict[str, dict]

    def _read(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(entry["path"]).select(*schema.names)

    def table(self, name: str) -> DataFrame:
        return self._read(self.tables[name])

    def log(self, name: str) -> DataFrame:
        return self._read(self.logs[name])

    def all_tables(self) -> Tables:
        """The five registrar tables, if the store has them all."""
        return Tables(**{name: self.table(name) for name in schemas.TABLES})


def latest(spark: SparkSession, store: str) -> Version | None:
    """The newest published version of a store."""
    names = fs.list_names(spark, f"{store.rstrip('/')}/manifests")
    if not names:
        return None
    return Version(spark, int(names[-1]), **json.loads(fs.read_text(spark, f"{store.rstrip('/')}/manifests/{names[-1]}")))


class Draft:
    """Tables and logs written for one change, seen by nobody until published."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store.rstrip("/")
        self.base = latest(spark, store)
        self.folder = f"{self.store}/data/{uuid.uuid4().hex}"
        self.tables: dict[str, dict] = {}
        self.logs: dict[str, dict] = {}

    def _write(self, entries: dict[str, dict], name: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        entries[name] = {"path": path, "schema": rows.schema.jsonValue()}
        return Version(self.spark, 0, {}, {})._read(entries[name])

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new state of a table and read it back."""
        return self._write(self.tables, name, for_storage(name, rows), [])

    def log(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a log of this change and read it back."""
        return self._write(self.logs, name, rows, partition_by or [])

    def publish(self) -> Version:
        """Make the drafted tables and logs the store's newest version; other tables stay."""
        number = self.base.number + 1 if self.base else 1
        tables = {**(self.base.tables if self.base else {}), **self.tables}
        fs.write_text(self.spark, f"{self.store}/manifests/{number:010d}", json.dumps({"tables": tables, "logs": self.logs}))
        return Version(self.spark, number, tables, self.logs)
