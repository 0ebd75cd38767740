"""Readers for Parquet dumps with declared schemas, as batches or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagflow.schemas import TABLE_SCHEMAS
from tagflow.sources import fs


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet dumps."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files, or of one Parquet file.

    A micro-batch takes at most so many files or, if their number isn't given, so many bytes, but one file at least.

    A single file is read through its folder with a file-name filter, because
    the file stream source needs a folder as its base.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if fs.is_file(spark, path):
        parent, name = fs.split_path(path)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables, by name, from a folder of dumps."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
