"""A history of every homicide's outcome, kept in a written table that takes one batch year at a time.

The table holds, per incident, what later batches can still change: whether a homicide and an arrest
were seen, the report in force, and the interval of the present outcome. A batch is reduced to the
same few values and merged in; earlier batches are never read again. Intervals that a batch ends are
only added. All values merged are maxima, so a batch that comes twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import cohort

OPEN = ("incident_id long, homicide boolean, arrested boolean,"
        " report struct<data_year:int,submission_date:timestamp_ntz,_c:int,cleared_except_id:smallint>, valid_from int, unresolved int")
CLOSED = "incident_id long, valid_from int, valid_to int, unresolved int"


class OutcomeHistory:
    """The history under a path on shared storage, as ``create`` began it.

    Each load writes the intervals it closed and then a new version of the open ones, which makes the load
    count: one that broke off is simply repeated. Older versions of the open intervals are no longer needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> OutcomeHistory:
        history = cls(spark, path)
        history._write(spark.createDataFrame([], CLOSED), "closed", 0)
        history._write(spark.createDataFrame([], OPEN), "open", 0)
        return history

    def _write(self, df: DataFrame, kind: str, load: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self._path, kind, f"load={load}"))

    def _read(self, kind: str, schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, load int").parquet(os.path.join(self._path, kind))

    def _latest(self) -> int:
        return self._read("open", OPEN).agg(F.max("load")).first()[0] or 0

    def apply(self, year: int, offenses: DataFrame, incidents: DataFrame, arrestees: DataFrame, code_lookups: DataFrame) -> None:
        """Merge the rows of the tables that batch ``year`` delivered; years come in ascending order."""
        arrived = lambda df: df.filter(F.col("data_year") == year)
        report = F.struct("data_year", "submission_date", (-F.col("cleared_except_id").cast("int")).alias("_c"), "cleared_except_id")
        news = (arrived(incidents).groupBy("incident_id").agg(F.max(report).alias("report"))
                .unionByName(cohort.homicide_incident_ids(arrived(offenses)).withColumn("homicide", F.lit(True)), allowMissingColumns=True)
                .unionByName(cohort.homicide_arrest_incidents(arrived(arrestees)).withColumn("arrested", F.lit(True)), allowMissingColumns=True))
        latest = self._latest()
        merged = (self._read("open", OPEN).filter(F.col("load") == latest).drop("load").unionByName(news, allowMissingColumns=True)
                  .groupBy("incident_id").agg(*(F.max(c).alias(c) for c in ("homicide", "arrested", "report", "valid_from", "unresolved"))))
        judged = cohort.with_clearance(merged.select("*", "report.data_year", "report.cleared_except_id"), code_lookups)
        outcome = F.when(F.col("homicide") & F.col("report").isNotNull(), F.when(F.col("arrested") | F.col("cleared_ac"), 0).otherwise(1))
        judged = judged.withColumn("now", outcome)
        judged = cut_lineage(self._spark, judged.withColumn("changed", F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("unresolved"))))
        ended = judged.filter(F.col("changed") & (F.col("valid_from") < year))
        self._write(ended.select("incident_id", "valid_from", F.lit(year).alias("valid_to"), "unresolved"), "closed", latest + 1)
        self._write(judged.select("incident_id", "homicide", "arrested", "report", F.when(F.col("changed"), year).otherwise(F.col("valid_from")).alias("valid_from"),
                                  F.col("now").alias("unresolved")), "open", latest + 1)

    def table(self) -> DataFrame:
        """``incident_id``, ``valid_from``, ``valid_to`` (null for the present outcome) and ``unresolved``."""
        latest = self._latest()
        present = self._read("open", OPEN).filter((F.col("load") == latest) & F.col("valid_from").isNotNull())
        past = self._read("closed", CLOSED).filter(F.col("load") <= latest)
        return past.drop("load").unionByName(present.select("incident_id", "valid_from", F.lit(None).cast("int").alias("valid_to"), "unresolved"))
