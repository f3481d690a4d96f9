"""Table writers and read-back.

Partitioned writes use Spark's ``REBALANCE`` on the partition columns: rows
are hash-distributed by those columns, and adaptive execution coalesces small
output partitions and splits skewed ones. A partition value holding a third
of all rows is therefore written by several tasks, while small tables end up
with few files. The distribution is a hash of the columns (no random salt),
so a task retried after an executor loss writes the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wahlstrom import session
from wahlstrom.functions import sqltext

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a NULL partition value


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *by)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a table."""
    df.write.mode("overwrite").parquet(path)


def parquet_partitioned_write(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace a whole table, partitioned by ``by``."""
    (
        _rebalanced(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def partition_replace(df: DataFrame, root: str, by: Sequence[str]) -> None:
    """Rewrite only the partitions present in ``df``; other partitions stay as they are.

    Rewriting the same rows again gives the same partition contents.
    """
    (
        _rebalanced(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(root)
    )


def compact_write(df: DataFrame, path: str, n_files: int, by: Sequence[str] = (), max_records_per_file: int | None = None) -> None:
    """Replace a table with a controlled number of output files."""
    writer = df.repartition(n_files).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def text_lines_write(lines: DataFrame, path: str, folders: Sequence[str], line_no: str, value_col: str = "value") -> None:
    """Land lines as text, one file in line order for each combination of the ``folders`` columns."""
    (
        lines.repartition(*folders)
        .sortWithinPartitions(*folders, line_no)
        .select(*folders, value_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*folders)
        .text(path)
    )


def land_files(df: DataFrame, folder: str, suffix: str, name_col: str = "file_path", content_col: str = "content", nested: bool = False) -> None:
    """Write each row's content (text or bytes) as one file, named by its percent-encoded ``name_col``.

    With ``nested`` slashes in a name stand for folders, as in ``day=1/key=2/file``.
    Tasks write the files themselves. A file appears under its name only when it is complete, and a
    task that runs again replaces its files with equal ones.
    """

    def write(batches):
        from urllib.parse import quote
        from uuid import uuid4

        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        files.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # Readers of the folder pass over names with a leading underscore.
                unfinished = f"{root}/_{uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(content.encode() if isinstance(content, str) else content)
                path = f"{root}/{quote(name, safe='/=' if nested else '')}{suffix}"
                if nested:
                    files.create_dir(path.rpartition("/")[0], recursive=True)
                files.move(unfinished, path)
            yield batch.select([0])

    written = df.select(F.col(name_col).alias("name"), F.col(content_col)).where("name IS NOT NULL").mapInArrow(write, "name string")
    written.write.format("noop").mode("overwrite").save()


def csv_export(df: DataFrame, path: str, sep: str = ",") -> None:
    """Header CSV export, replacing the folder."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def json_write(df: DataFrame, path: str, by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """JSON Lines; with ``by``, one folder per partition value."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if by:
        writer = writer.partitionBy(*by)
    writer.json(path)


def json_snapshot_write(
    df: DataFrame, root: str, ts: str, keys: Sequence[str] = (), stamp_format: str = "yyyyMMdd_HHmmss", stamp: str = "snapshot"
) -> None:
    """Land rows as JSON under ``<stamp>=<UTC time of ts>/<key>=<value>`` folders.

    Landing the same keys again replaces their file. The stamp is formatted in the session time zone,
    which jobs set to UTC. Tasks put the files in place, as there may be one for nearly every row.
    """
    session.make_folder(df.sparkSession, root)
    folders = {stamp: F.date_format(F.col(ts), stamp_format)} | {key: F.col(key).cast("string") for key in keys}
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(NULL_FOLDER))) for name, value in folders.items()]
    lines = df.select(F.concat_ws("/", *parts, F.lit("rows")).alias("file_path"), F.to_json(F.struct(*[c for c in df.columns if c not in folders])).alias("line"))
    land_files(lines.groupBy("file_path").agg(F.concat_ws("\n", F.collect_list("line")).alias("content")), root, ".json", nested=True)


def jdbc_overwrite(df: DataFrame, url: str, table: str, props: Mapping[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Replace a serving table over JDBC; ``num_partitions`` bounds concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (props or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema, columns in declared order.

    Partition columns take their types from the schema, so ids such as
    ``0001`` stay strings instead of being inferred as numbers.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    return sqltext.project(df, sqltext.columns_of(schema))


def write_and_read(df: DataFrame, path: str, by: Sequence[str] = (), replace_partitions: bool = False) -> DataFrame:
    """Write ``df`` (whole-table replace, or partition replace) and return it read back."""
    schema = df.schema
    if by and replace_partitions:
        partition_replace(df, path, by)
    elif by:
        parquet_partitioned_write(df, path, by)
    else:
        parquet_overwrite(df, path)
    return read_back(df.sparkSession, path, schema)
