"""Shared steps of the corpus jobs: cutting lineage through written tables and
joining a side that is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_folder

#: Rows up to which a narrow table (a few numbers a row) may be broadcast.
BROADCAST_ROWS = 1_000_000

#: The whitespace that separates words, as a character class body.
SPACE = r"\x20\x09-\x0D"


#: Rows of a narrow table that one task handles at least, where a bound of all rows is known.
ROWS_PER_TASK = 50_000


def stored(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
    """``df`` written once to a new folder under the cluster's shared checkpoint
    folder and read back, so later steps neither recompute it nor depend on the
    executors that made it.  If ``df`` is known to have ``most_rows`` at most, it takes
    no more tasks and files than so many rows need."""
    path = run_folder(df.sparkSession, name)
    if most_rows is not None:
        df = df.coalesce(most_rows // ROWS_PER_TASK + 1)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows; otherwise as it
    is, for a shuffle join.  ``df`` should be a stored table, whose count is cheap."""
    return F.broadcast(df) if df.count() <= limit else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the fifth of all ids that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def bound(value: Column, use) -> Column:
    """``use(v)`` with ``v`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]
