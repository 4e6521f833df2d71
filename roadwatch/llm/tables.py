"""Readers for the corpus tables and the folders that operators write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder named by ``spark.checkpoint.dir``.

    Where none is set, a session on one machine gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and a table used twice is computed once.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, with signs added until none is a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n.lower() not in taken) for name in names]


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` (long) that tells all rows of ``df`` apart, equal ones included.

    That is ``doc_id`` where no row lacks or repeats it.  Else rows are numbered and stored
    with their numbers, as Spark may number them differently each time.
    """
    doc_id = F.col("doc_id").cast("long")
    unclear = df.groupBy(doc_id.alias("doc_id")).count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return df.withColumn(name, doc_id)
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "rows")
