"""Shared pieces of the streaming jobs.

Sources are folders of arriving Parquet files.  Sinks are written per micro-batch
into a folder named by the batch id, replacing whatever a previous attempt of the
same batch left there, so a batch replayed after a crash or restart is written once.
Progress and operator state live in the query's checkpoint folder, so a restarted
query resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, directory: str, schema: StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Stream the Parquet files matching ``file_glob`` as they arrive in ``directory`` (a
    folder or a glob pattern), oldest first.  A backlog is taken in batches of bounded size."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.parquet(directory)


def stored_on(store: DataFrame, rows: DataFrame, arrived: str) -> DataFrame:
    """The rows of ``store`` from the arrival days that occur in ``rows``.  The days, which are few however
    many rows there are, go into the filter, so that files of other days are not opened."""
    days = [r[0] for r in rows.select(F.to_date(arrived)).distinct().collect()]
    return store.filter(F.col("arrival_day").isin(days))


def first_deliveries(batch: DataFrame, batch_id: int, store: str, key: str, arrived: str) -> DataFrame:
    """Rows of a batch that no earlier batch brought, once each; they are kept in ``store``.

    Copies of a row share their arrival time, so a row is only looked up among stored rows
    of its arrival day, whenever that was: files may come in any order and any delay.  A
    batch that runs again replaces what it stored before."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).withColumn("arrival_day", F.to_date(arrived))
    before = read_batches(spark, store, rows.schema).filter(F.col("batch_id") < batch_id)
    path = f"{store}/batch_id={batch_id}"
    rows.join(stored_on(before, batch, arrived).select(key, "arrival_day"), [key, "arrival_day"], "left_anti") \
        .select(*rows.columns).write.mode("overwrite").partitionBy("arrival_day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*batch.columns)


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; safe to call again later."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by the batches of a stream to ``path/batch_id=<id>`` (``batch_id`` column included)."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # nothing written yet
            raise
        return spark.createDataFrame([], full)
