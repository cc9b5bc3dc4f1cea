"""File stream sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``.

    ``path`` is a landing folder, or a single file (then its folder is watched
    for files of that name only). Each micro-batch takes at most
    ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Hadoop's file systems know remote files as well as local ones.
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = files.makeQualified(place).getParent().toString()
    return reader.parquet(path)
