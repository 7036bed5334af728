"""A live table of first deliveries, for files that come in any order.

Every micro-batch is merged into a folder of changes.  An event seen for the
first time adds a row with ``change`` 1.  If a later-read file holds an
earlier delivery of a known event, that delivery takes its place: it adds a
row with 1, and the one it supersedes a row with -1.

Nothing is dropped by a clock.  A batch looks only at the changes of lower ones,
so a batch that is repeated after a restart adds the same rows again, which
readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panewise.operators.clean import first_deliveries

DAY_MS = 86_400_000

DELIVERY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("tagged_late", T.BooleanType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("log_offset", T.LongType()),
])
CHANGE_SCHEMA = T.StructType([T.StructField("change", T.LongType()), *DELIVERY_SCHEMA.fields,
                              T.StructField("batch_id", T.LongType()), T.StructField("event_day", T.LongType())])


def first_delivery_changes(firsts: DataFrame, known: DataFrame) -> DataFrame:
    """What the first deliveries of a batch change about the ``known`` ones
    (one row per event id each)."""
    fields = DELIVERY_SCHEMA.fieldNames()
    old = known.select(F.col("event_id").alias("known_id"), F.struct(F.lit(-1).cast("long").alias("change"), *fields).alias("old"))
    new = F.struct(F.lit(1).cast("long").alias("change"), *fields)
    earlier = F.struct("arrival_ms", "log_offset") < F.struct("old.arrival_ms", "old.log_offset")
    met = firsts.join(old, F.col("event_id") == F.col("known_id"), "left").filter(F.col("old").isNull() | earlier)
    return met.select(F.explode(F.array_compact(F.array(new, "old"))).alias("c")).select("c.*")


def follow_deliveries(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Merge the stream into ``folder``.

    All deliveries of an event carry the same event time, so a batch is
    compared only with the days that its own events fall on.  Each day's changes
    lie in as few files as their size allows.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.col("event_ms") / DAY_MS)
        firsts = first_deliveries(batch.filter("event_id IS NOT NULL"))
        known = spark.createDataFrame([], CHANGE_SCHEMA)
        if batch_id > 0:
            days = [r[0] for r in batch.filter("event_ms IS NOT NULL").select(day).distinct().collect()]
            known = _changes(spark, folder).filter((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
        (first_delivery_changes(firsts, first_deliveries(known)).withColumn("event_day", day).hint("rebalance", "event_day")
         .write.mode("append").partitionBy("event_day").parquet(f"{folder}/changes/batch_id={batch_id}"))

    return (stream.select(*DELIVERY_SCHEMA.fieldNames()).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder}/changes")


def read_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each event id once, at its first delivery so far."""
    return first_deliveries(_changes(spark, folder)).select(*DELIVERY_SCHEMA.fieldNames())
