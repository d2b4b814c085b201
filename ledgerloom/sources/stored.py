"""Stored tables that a stopped write leaves as they were.

A table is a folder of data folders and small numbered pointer files. A write
puts the partitions it replaces into a new data folder and then adds a pointer
that says in which folder each partition now lies. Readers follow the newest
pointer that is complete, so a write that stops anywhere changes nothing, and a
table can be read while its next version is being written.

    <path>/data-<id>/_part=2023-01-31/part-*.parquet
    <path>/_versions/000000000001

One job at a time writes to a table: of two, the second to finish fails. Older
versions stay until a retention job of the owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def part_of(column: str) -> F.Column:
    """The name of a row's partition; partition columns are dates or whole numbers."""
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


class StoredTable:
    """The table at ``path``, in partitions by column ``by``."""

    def __init__(self, spark: SparkSession, path: str, by: str):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by
        self._made: set[str] = set()

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._file(folder)
        return sorted(x.getPath().getName() for x in fs.listStatus(path)) if fs.exists(path) else []

    def version(self) -> dict | None:
        """The newest complete pointer: the table's schema and each partition's folder; None before the first write."""
        for name in reversed(self._names("_versions")):
            fs, path = self._file(f"_versions/{name}")
            stream = fs.open(path)
            try:
                return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:  # a write stopped inside the pointer
                continue
            finally:
                stream.close()
        return None

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The stored rows, of ``parts`` only if given; None before the first write."""
        version = self.version()
        if version is None:
            return None
        schema, folders = T.StructType.fromJson(version["schema"]), version["folders"]
        wanted = folders if parts is None else [x for x in parts if x in folders]
        paths = [f"{self.path}/{folders[x]}/_part={x}" for x in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame) -> DataFrame | None:
        """The stored rows of all partitions that ``rows`` belong to."""
        return self.read([r["part"] for r in rows.select(part_of(self.by).alias("part")).distinct().collect()])

    def named(self, rows: DataFrame, level: bool) -> DataFrame:
        """``rows`` dealt by partition, with its name ``_part``: added last, so that the shuffle doesn't carry it with every row."""
        dealt = rows.hint("rebalance", F.col(self.by)) if level else rows.repartition(F.col(self.by))
        return dealt.withColumn("_part", part_of(self.by))

    def replace(self, rows: DataFrame, level: bool = True, tidy: bool = False, whole: bool = False) -> None:
        """Store ``rows`` in place of the partitions they belong to; other partitions stay, unless ``rows`` are the ``whole`` table.

        ``level`` cuts large partitions into files of even size, which small
        writes don't need. ``tidy`` removes folders that this object made itself
        and no longer needs; results read from them before must not be used again.
        """
        before = {} if whole else (self.version() or {}).get("folders", {})
        number = int((self._names("_versions") or ["0"])[-1]) + 1
        folder = f"data-{uuid.uuid4().hex}"
        self.named(rows, level).write.partitionBy("_part").parquet(f"{self.path}/{folder}")
        new = {x.removeprefix("_part="): folder for x in self._names(folder) if x.startswith("_part=")}
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        self._point(number, {"schema": schema.jsonValue(), "folders": before | new})
        self._made.add(folder)
        if tidy:
            for old in self._made - set((before | new).values()):
                fs, path = self._file(old)
                fs.delete(path, True)
                self._made.discard(old)

    def _point(self, number: int, version: dict) -> None:
        fs, path = self._file(f"_versions/{number:012d}")
        stream = fs.create(path, False)  # fails if another job was faster
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the stored table at ``path``; None before its first write."""
    return StoredTable(spark, path, "").read()
