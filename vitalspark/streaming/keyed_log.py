"""A keyed table kept as an idempotent log of micro-batch upserts.

Each micro-batch writes its changed rows to its own ``batch=<id>`` folder,
replacing that folder if the batch is run again after a failure, so a retried
batch never counts twice. The current table is the latest version of every key,
picked by one shuffle on the key when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


class KeyedLog:
    """Upserts keyed by ``keys`` under ``path``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Record new versions of some keys; rerunning the same batch id replaces its folder."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def versions(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The rows of all batches, each with the number of its ``batch``.

        With ``schema``, a log that no batch has written yet reads as an empty table.
        """
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Current table: for every key, the row of the latest batch that wrote it."""
        log = self.versions(spark, schema)
        latest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        return (log.withColumn("_rank", F.row_number().over(latest))
                .where("_rank = 1").drop("_rank", BATCH))
