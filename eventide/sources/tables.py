"""Reading the stored tables with their declared schemas, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry text that is parsed row by row (XML, JSON).
TEXT_TABLES = ("raw_events", "log_lines", "history_responses")


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks, which
    then do all of the per-row parsing alone.  Only in that case are the rows
    dealt round-robin over the default parallelism; a scan that already has
    enough splits -- any large table -- is returned untouched, with no shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table with its fixed schema."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    return spread_narrow_scan(df) if name in TEXT_TABLES else df


def read_raw_events(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed device messages: ``seq, received_at, feed, payload``.

    Every stored row comes back unchanged, identical redeliveries and null
    payloads included.  With ``streaming=True`` the same files are read as a
    file stream; the union of all micro-batches is the same multiset of rows.
    """
    if not streaming:
        return spread_narrow_scan(spark.read.schema(schemas.RAW_EVENTS).parquet(path))
    return stream_table(spark, path, schemas.RAW_EVENTS, max_files_per_trigger)


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream: its files so far, then those that arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        # A file stream watches a folder; a single landed file is watched by name.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
