"""Document tables and the intermediate tables that cut a job into steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_run_folder
from eventide.sources.tables import table_path

_CLEAN = "spark.sql.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``, with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The written table cuts the lineage, so a lost executor costs one step and
    not the whole job.  The step's shuffle files are dropped once it is
    written; without that they pile up until the session ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    before = spark.conf.get(_CLEAN, "false")
    spark.conf.set(_CLEAN, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(*settled: DataFrame) -> None:
    """Delete tables that ``settle`` returned in this run and nothing reads any more."""
    for df in settled:
        spark = df.sparkSession
        for file in df.inputFiles():
            path = spark._jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False)
