"""Session helpers: partition sizing and the command-line job list."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from voltline.config import _bytes, partition_count


def test_byte_sizes():
    assert _bytes("64MB") == 64 << 20 and _bytes("1g") == 1 << 30 and _bytes("512") == 512 and _bytes("10k") == 10240


def test_small_inputs_get_one_partition_per_core(spark):
    df = spark.range(100)
    assert partition_count(df) == spark.sparkContext.defaultParallelism


def test_partitions_stay_bounded_whatever_the_shuffle_setting(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        assert partition_count(spark.range(100_000)) == 782  # 800,000 bytes, 1 kB each
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_files_count_by_the_room_of_their_rows(spark, scratch_dir):
    spark.range(200_000).select("id", (F.col("id") % 7).cast("string").alias("key")).write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    stored = sum(path.stat().st_size for path in Path(scratch_dir, "rows").glob("*.parquet"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    try:
        assert partition_count(rows) >= 4 * stored / 10240
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
