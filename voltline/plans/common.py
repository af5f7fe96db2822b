"""Shared steps of the jobs: loading tables, decoding readings, writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.config import partition_count, prepare, run_folder
from voltline.functions.codec import decode_readings, good_readings
from voltline.schemas import ALLOW_FILE_LINES, READING_COLUMNS, SUBMISSIONS
from voltline.sources.topics import distinct_records, read_topic

ON_ERROR = ("quarantine", "fail")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored topic dump from the tables folder, with the fixed topic schema."""
    prepare(spark)
    return read_topic(spark, table_path(tables_dir, name))


def allow_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(ALLOW_FILE_LINES).parquet(table_path(tables_dir, "allow_file_lines"))


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(SUBMISSIONS).parquet(table_path(tables_dir, "sensor_submissions"))


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition by record id when the scan yields fewer splits than cores.

    A large topic arrives in many splits and is decoded where it is read. A
    small one (a single Parquet row group is one split) would be decoded by
    one task; spreading it by (part_id, seq) first also gives the partitioning
    that removing copies needs, so that step then shuffles nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "part_id", "seq")
    return df


def decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the readings topic, decoded, with ``reason`` set on bad ones. Copies kept."""
    return decode_readings(spread(topic(spark, tables_dir, "sensor_topic")))


def readings_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good readings; copies of a record not yet removed (for steps that remove them later)."""
    return good_readings(decoded_readings(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good readings, one row per record.

    Nearly all records are unique, so comparing them where they are read would hold all rows of a split in memory and
    still pass them on. Those of a large topic are first dealt out by record id, into parts of bounded size.
    """
    return distinct_records(by_record(readings_with_copies(spark, tables_dir)))


def by_record(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by record id if they are too many for one part per core (``spread`` sees to fewer)."""
    parts = partition_count(rows)
    return rows.repartition(parts, "part_id", "seq") if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def decode_and_divert(spark: SparkSession, tables_dir: str, run: str,
                      on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Decode the readings topic once and write good and bad records in one pass.

    The records land under ``run/decoded`` partitioned by status; bad ones keep
    their raw value and reason (the quarantine), good ones only the typed
    columns. Returns (good readings, quarantined records), one row per record,
    read from what was written. With ``on_error='fail'`` a bad record fails the
    job instead.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    decoded = decoded_readings(spark, tables_dir)
    bad = F.col("reason").isNotNull()
    rows = distinct_records(decoded.select(
        *READING_COLUMNS, F.when(bad, F.col("value")).alias("value"), "reason",
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("decoded")).alias("status")))
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{run}/decoded")
    written = spark.read.schema(rows.schema).parquet(f"{run}/decoded")  # no rows leave no file to infer it from
    good = written.filter(F.col("status") == "decoded").select(*READING_COLUMNS)
    quarantined = written.filter(F.col("status") == "quarantined").select(
        "part_id", "seq", "ts", "key", "value", "reason")
    if on_error == "fail":
        require_none(quarantined)
    return good, quarantined


def require_none(quarantined: DataFrame) -> None:
    """Fail if there is a record that could not be decoded, naming one."""
    for row in quarantined.select("part_id", "seq", "reason").limit(1).collect():
        raise ValueError(f"undecodable reading at partition {row.part_id} offset {row.seq}: {row.reason}")


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written table (cuts lineage).

    The files shuffled for it are removed once it is written. A job of many steps would else hold those of all its steps.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (a log sink), compressed, as a record may give several lines that are much alike."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").option("compression", "gzip").text(path)


def new_run(spark: SparkSession, job: str) -> str:
    prepare(spark)
    return run_folder(spark, job)
