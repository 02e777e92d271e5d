"""Write-once batch folders and the small state a micro-batch hands to the next.

``foreachBatch`` may run a micro-batch again after a failure.  Every output
of a batch is therefore written to its own ``batch_id=N`` folder, first under
a temporary name and then renamed into place; a batch that is complete is not
written again.  Downstream streams read those folders as a
file source, so each batch's rows reach them exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` under ``root`` unless it is there already.

    The batch is written to a staging folder and then moved into place.  Where
    a store moves a folder file by file, a crash can leave half of it; the
    marker file that comes last tells, and the next attempt moves the rest of
    that staging folder instead of writing the batch anew.  Returns True when
    this call completed the batch.
    """
    spark = df.sparkSession
    target = batch_folder(root, batch_id)
    if exists(spark, f"{target}/{_COMPLETE}"):
        return False
    fs, folder = _fs(spark, target)
    if fs.exists(folder):
        _, staged = _fs(spark, f"{root}/_tmp-{batch_id}-*/_SUCCESS")
        for done in fs.globStatus(staged) or []:
            _move_files(fs, done.getPath().getParent(), folder)
    else:
        staging = f"{root}/_tmp-{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(staging)
        if not fs.rename(_fs(spark, staging)[1], folder):
            raise RuntimeError(f"could not move {staging} to {target}")
    fs.create(_fs(spark, f"{target}/{_COMPLETE}")[1]).close()
    return True


def _move_files(fs, source, target) -> None:
    """Move the data files that ``target`` doesn't have yet; one file is moved as a whole or not at all."""
    for file in fs.listStatus(source):
        path = fs.makeQualified(target).suffix(f"/{file.getPath().getName()}")
        if file.getPath().getName().startswith("part-") and not fs.exists(path):
            fs.rename(file.getPath(), path)


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders under ``root`` as one table (with a ``batch_id`` column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def last_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The state written by the latest batch before ``batch_id``, which may have no rows; null without one."""
    previous = batch_folder(root, batch_id - 1)
    if batch_id > 0 and exists(spark, previous):
        return spark.read.parquet(previous)
    fs, folder = _fs(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")]
    earlier = [n for n in numbers if n < batch_id]
    return spark.read.parquet(batch_folder(root, max(earlier))) if earlier else None
