"""Where jobs write: run folders, atomically published tables and the append-only
history table.

* ``run_folder`` gives each run a new folder under the session's
  ``spark.checkpoint.dir``, the shared folder the cluster names for such output.
  Only a local session without that setting gets a temporary folder of its own.
* ``publish`` writes a complete new version of a table next to the old ones and
  then switches the table's ``_CURRENT`` pointer with one atomic rename, so readers
  see either the old or the new version, never a partial one.  Old versions stay.
* ``HistoryTable`` is the stored history plus revision batches appended under one
  root; each batch is committed once by an exclusive marker file, so a repeated
  batch never appends twice and nothing is ever deleted.  Folding gathers committed
  batches in one base version, so reads do not open ever more small files.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timebuckets as tb
from . import sharedfiles
from .feeds import HISTORY_SCHEMA

_POINTER = "_CURRENT"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.  A local session without one gets
    a fresh temporary folder, recorded as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="supplygrid-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None, label: str = "v") -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and make it
    current atomically; returns the version folder, whose name starts with ``label``."""
    root = table_root.rstrip("/")
    version = f"{label}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    sharedfiles.write_text(df.sparkSession, f"{root}/{_POINTER}", version, replace=True)
    return f"{root}/{version}"


def current_version(spark: SparkSession, table_root: str) -> str | None:
    pointer = f"{table_root.rstrip('/')}/{_POINTER}"
    if not sharedfiles.exists(spark, pointer):
        return None
    return f"{table_root.rstrip('/')}/{sharedfiles.read_text(spark, pointer).strip()}"


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the version of a published table that is current now."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version)


APPENDED_SCHEMA = T.StructType(
    list(HISTORY_SCHEMA.fields)
    + [
        T.StructField("arrival_window_start", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("bucket_date", T.DateType()),
    ]
)


class HistoryTable:
    """Stored history (read-only) plus revision batches appended under ``root``.

    A batch is written to a fresh attempt folder and then committed by creating
    its marker file exclusively.  Batches are small and written flat, sorted by
    bucket date so row-group statistics prune on it; compaction rewrites the
    table partitioned by bucket date.  A batch whose marker exists is never written
    again, and an attempt that lost the race or crashed is simply never read, so
    nothing is deleted and nothing is appended twice.

    ``fold`` publishes all revisions up to some batch as one base version, partitioned by
    bucket date.  The version's name tells that batch, so the one pointer that makes it
    current also says which batches it replaces: a reader sees every revision once, before,
    during and after a folding, and whether or not it ends.  Any job may fold while a stream
    appends.
    """

    #: Commit markers of this many batches share a folder, so that reads list few names.
    MARKERS_PER_FOLDER = 1000

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.stored = stored

    def _marker(self, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/_committed/{batch_id // self.MARKERS_PER_FOLDER}/batch_id={batch_id}"

    def _commit(self, batch_id: int) -> tuple[str, str] | None:
        """Folder and writer of a committed batch."""
        if not sharedfiles.exists(self.spark, self._marker(batch_id)):
            return None
        folder, _, writer = sharedfiles.read_text(self.spark, self._marker(batch_id)).partition("\n")
        return folder, writer

    def _base(self) -> tuple[str | None, int]:
        """Folder of the base version and the last batch folded into it (-1: none)."""
        version = current_version(self.spark, f"{self.root.rstrip('/')}/base")
        return version, -1 if version is None else int(version.rsplit("/", 1)[1].split("-")[1])

    def committed(self, after: int = -1) -> dict[int, str]:
        """Batch id -> folder of its committed attempt, for batches later than ``after``."""
        root = f"{self.root.rstrip('/')}/_committed"
        folders = [f for f in sharedfiles.names(self.spark, root) if f.isdigit() and int(f) >= (after + 1) // self.MARKERS_PER_FOLDER]
        names = [n for f in folders for n in sharedfiles.names(self.spark, f"{root}/{f}")]
        batches = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))
        return {b: self._commit(b)[0] for b in batches if b > after}

    def _revisions(self, base: str | None, attempts: list[str]) -> DataFrame | None:
        """Rows of a base version and of single batches."""
        reader = self.spark.read.schema(APPENDED_SCHEMA)
        parts = ([reader.parquet(base)] if base else []) + ([reader.parquet(*attempts)] if attempts else [])
        return reduce(DataFrame.unionByName, [p.select(*APPENDED_SCHEMA.fieldNames()) for p in parts]) if parts else None

    def appended(self, before_batch: int | None = None, bucket_dates: list | None = None) -> DataFrame | None:
        """Appended revisions, only of batches before ``before_batch`` and of the
        given bucket dates if given (pruned by partition or by Parquet statistics)."""
        base, folded = self._base()
        rows = self._revisions(base, [p for b, p in self.committed(folded).items() if before_batch is None or b < before_batch])
        if rows is not None and before_batch is not None and before_batch <= folded:
            rows = rows.where(F.col("batch_id") < before_batch)
        if rows is not None and bucket_dates is not None:
            rows = rows.where(F.col("bucket_date").isin(list(bucket_dates)))
        return rows

    def unfolded(self) -> int:
        """How many committed batches are still read one by one."""
        return len(self.committed(self._base()[1]))

    def fold(self) -> bool:
        """Publish a base version that takes in the committed batches; returns whether
        there were any.

        Batches are folded in unbroken order only, as an earlier one may still be on its
        way.  Every folding rewrites the revisions folded before, so let as many batches
        gather as reads can bear.
        """
        base, folded = self._base()
        waiting, last = self.committed(folded), folded
        while last + 1 in waiting:
            last += 1
        if last == folded:
            return False
        rows = self._revisions(base, [p for b, p in waiting.items() if b <= last])
        publish(rows.hint("rebalance", "bucket_date"), f"{self.root.rstrip('/')}/base", ["bucket_date"], f"through-{last}")
        return True

    def rows(self, before_batch: int | None = None, bucket_dates: list | None = None) -> DataFrame | None:
        """The ten stored columns of stored and appended rows, optionally only of
        keys whose bucket falls on one of ``bucket_dates``."""
        parts = []
        if self.stored is not None:
            stored = self.stored
            if bucket_dates is not None:
                # A condition on the start of the label reaches the Parquet scan.
                days = [F.col("TIMESTAMP").startswith(f"{d:%d-%m-}{d.year:04d} ") for d in bucket_dates]
                stored = stored.where(reduce(Column.__or__, days, F.lit(False)))
            parts.append(stored.select(*HISTORY_SCHEMA.fieldNames()))
        appended = self.appended(before_batch, bucket_dates)
        if appended is not None:
            parts.append(appended.select(*HISTORY_SCHEMA.fieldNames()))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def revisions(self) -> DataFrame:
        """The whole table: the ten stored columns of every row, after
        ``arrival_window_start``, which is null for rows stored from the start."""
        columns = ["arrival_window_start", *HISTORY_SCHEMA.fieldNames()]
        stored = None if self.stored is None else self.stored.withColumn("arrival_window_start", F.lit(None).cast("timestamp"))
        parts = [p.select(*columns) for p in (stored, self.appended()) if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], APPENDED_SCHEMA).select(*columns)

    def _already(self, batch_id: int, writer: str) -> bool:
        """Whether ``writer`` has committed this batch before.  A batch id taken by
        another writer is an error: its rows are not the ones at hand."""
        commit = self._commit(batch_id)
        if commit and commit[1] != writer:
            raise ValueError(
                f"batch {batch_id} of {self.root} was written by {commit[1] or 'a batch job'}, not by {writer or 'a batch job'}; "
                "a stream with a new checkpoint needs a new history root")
        return commit is not None

    def append(self, revisions: DataFrame, batch_id: int, writer: str = "") -> bool:
        """Write one batch of revisions unless ``writer`` (a streaming query's id) has
        committed it already; returns whether this call committed it."""
        if self._already(batch_id, writer):
            return False
        attempt = f"{self.root.rstrip('/')}/attempts/batch-{batch_id:09d}-{uuid.uuid4().hex}"
        bucket_date = tb.local_date(tb.table_label_to_local_seconds(F.col("TIMESTAMP")))
        out = revisions.withColumns({"bucket_date": bucket_date, "batch_id": F.lit(batch_id).cast("long")})
        (
            out.select(*APPENDED_SCHEMA.fieldNames())
            .sortWithinPartitions("bucket_date")
            .write.mode("errorifexists")
            .parquet(attempt)
        )
        if sharedfiles.write_text(self.spark, self._marker(batch_id), f"{attempt}\n{writer}"):
            return True
        self._already(batch_id, writer)
        return False
