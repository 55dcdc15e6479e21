"""Running offense counts per batch year and normalised offense code over arriving files.

Offense files land in a folder over time. A Structured Streaming query reads them with the
declared schema, keeps the running counts in its state store and checkpoint, and after
every micro-batch rewrites the complete count table. The checkpoint records which files
were consumed, so a stopped and restarted query neither skips nor recounts a file; the
count table is overwritten, never appended, so a replayed batch cannot double it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_code
from ..sources.schemas import SCHEMAS


def offense_count_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of (data_year, offense_code, offenses) over files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["offenses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    offenses = reader.parquet(source_dir)
    return (offenses.groupBy("data_year", norm_code(F.col("offense_code")).alias("offense_code"))
            .agg(F.count("*").alias("offenses")))


def run_offense_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                       files_per_batch: int | None = None) -> None:
    """Process every file available now (resuming from the checkpoint), then stop."""

    def write_counts(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (offense_count_stream(spark, source_dir, files_per_batch)
             .writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write_counts)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        F.col("data_year").cast("int"), "offense_code", F.col("offenses").cast("bigint"))
