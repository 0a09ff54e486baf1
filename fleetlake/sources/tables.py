"""Reading the layer and audit tables of a table folder (`<root>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import is_folder, path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's files read as a stream (each new Parquet file is new input).

    A table stored as a single file is watched through its folder with a name
    filter, since a file stream source watches folders.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_exists(spark, path) and not is_folder(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
