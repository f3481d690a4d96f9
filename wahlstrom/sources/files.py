"""File and database sources.

Schemas are declared wherever the layout is known; inference is opt-in,
because an inferred JSON schema fails analysis when a batch lacks a field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wahlstrom.session import table_path


def read_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    """A landed input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_root, name))


def in_fewer_tasks(files: DataFrame) -> DataFrame:
    """Very many small files, read by as many tasks as a shuffle has instead of one for every few files."""
    return files.coalesce(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def csv_delimited_scan(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Header CSV; every column is a string."""
    return spark.read.options(header=True, sep=sep, encoding=encoding, inferSchema=False).csv(path)


def csv_inferred_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header CSV with inferred types (an extra pass over the data)."""
    return spark.read.options(header=True, sep=sep, inferSchema=True).csv(path)


def csv_headerless_scan(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """CSV without a header: positional ``_c0, _c1, ...`` or a declared schema."""
    reader = spark.read.options(header=False, sep=sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A silver or gold table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_partition_scan(spark: SparkSession, root: str, schema: StructType | None = None, **partition) -> DataFrame:
    """A partitioned table read from its root, pruned to the given partition values.

    Reading the root (not a leaf folder) keeps the partition columns; the
    ``where`` on them becomes a partition filter, so other folders are not listed.
    """
    df = parquet_scan(spark, root, schema)
    for name, value in partition.items():
        df = df.where(F.col(name) == F.lit(value))
    return df


def binary_file_scan(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files as ``path, modificationTime, length, content`` rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    props: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a serving table or view; with a partition column the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def csv_positional_scan(
    spark: SparkSession, path: str, schema: StructType, key_column: str, key_pattern: str, sep: str = ";"
) -> DataFrame:
    """Large delimited files with title lines, read splittably.

    Every line is read under a positional all-string schema (no header
    handling), and only lines whose ``key_column`` matches ``key_pattern``
    are kept, so title and header lines drop out without numbering lines
    per file. Unlike a whole-file read this splits one large file over many
    tasks; it needs data lines to be recognisable by a key pattern.
    """
    lines = spark.read.options(header=False, sep=sep, mode="PERMISSIVE").schema(schema).csv(path)
    return lines.where(F.col(key_column).rlike(key_pattern))
