"""Output tables: where jobs store them, and how rows are merged into them.

Jobs write to the folder named by the session's ``spark.checkpoint.dir``
(a shared, durable location on a cluster) unless a target is given, so a
restarted or re-run job replaces exactly the partitions it produced.  How a
table is stored is in ``stored.py``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.stored import StoredTable


def table_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``<spark.checkpoint.dir>/tables``.

    On a cluster the setting must name a shared, durable folder.  Only a
    session with a local master and no setting gets a scratch folder of its
    own (made here, once per session), so a local run works out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder or pass an explicit target path")
        root = tempfile.mkdtemp(prefix="ledgerloom-local-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, "tables")


def target_path(spark: SparkSession, name: str, target: str | None = None, source: str | None = None) -> str:
    """``target`` if given, else table ``name`` under the shared table root;
    with a ``source`` folder the table is kept per source path, so loads
    from different feeds never merge into one another's table."""
    if target:
        return target
    path = os.path.join(table_root(spark), name)
    if not source:
        return path
    source = source.rstrip("/")
    return os.path.join(path, f"{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def upsert(table: StoredTable, updates: DataFrame, keys: list[str], level: bool = True, tidy: bool = False) -> None:
    """Replace the rows of ``updates`` (unique per ``keys``) in a stored table,
    rewriting only the partitions they touch.  Keys compare null-safely."""
    stored = table.touched(updates)
    if stored is not None:
        own = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in keys])
        updates = updates.unionByName(stored.join(own, same, "left_anti"))
    table.replace(updates, level, tidy)


def merge(table: StoredTable, rows: DataFrame, level: bool = True, tidy: bool = False) -> None:
    """Add ``rows`` to a stored table; equal rows are stored once, so a batch that comes again adds nothing."""
    stored = table.touched(rows)
    table.replace((rows if stored is None else rows.unionByName(stored)).distinct(), level, tidy)
