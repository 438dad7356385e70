"""Input tables and the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids that every executor can hold: at 8 bytes each and as much again for the table around them, under 100 MB.
_HELD_IDS = 5_000_000
#: Rows of a few numbers that make up a task.
_NARROW_ROWS = 500_000


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which all executors share.

    The cluster names it in spark.checkpoint.dir.  A session that runs in one
    process may leave it unset and gets a temporary one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="cellwise-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder; Spark removes the files when it is done with them."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def gathered(df: DataFrame) -> DataFrame:
    """``df`` saved, to be read in as few tasks as its narrow rows fill; for small tables that are shuffled again and again."""
    df = saved(df)
    return df.coalesce(1 + df.count() // _NARROW_ROWS)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet in a new folder of the shared one, read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids`` (one column of that name, of whole numbers), or isn't: ``left_anti``.

    A short list goes to all executors, so that wide rows stay where they are;
    a longer one is joined by shuffling both.
    """
    ids = saved(ids.distinct())
    return df.join(F.broadcast(ids) if ids.count() <= _HELD_IDS else ids, column, how)
