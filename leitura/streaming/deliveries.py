"""Landing a broker's delivery log by its offsets, and the runs in it.

The log says which message was delivered when, and counts the deliveries of each
log partition. That count is the progress record: it moves on after a batch is
written, and a batch repeated after a stop replaces its own files.

Batches are small and logs are long, so a file holds many batches; each row says
which one it came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.sources.tables import is_folder
from leitura.streaming.landing import write_batch

#: Deliveries of each log partition that one Spark job lands.
STEP = 10_000_000

SECOND = 1_000_000


def batch_of(size: int) -> Column:
    """Number of the batch that each row belongs to: up to ``size`` rows that follow
    each other within a partition."""
    row = F.monotonically_increasing_id()
    place = row.bitwiseAND(2**33 - 1)  # the partition is in the bits above
    return row - place % size


class DeliveryLog:
    """Landed deliveries and offsets in the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def offsets(self) -> DataFrame:
        """(passo, log_partition, proximo): each step, and the next offset after it."""
        schema = "passo long, log_partition long, proximo long"
        if not is_folder(self.spark, f"{self.base}/offsets"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/offsets")

    def land(self, deliveries: DataFrame, messages: DataFrame, batch_size: int = 25, step: int = STEP) -> int:
        """Land all deliveries from the recorded offsets on, in batches of up to
        ``batch_size`` messages (column ``remessa``); returns how many.

        ``messages`` may repeat a message; its copies are one. Deliveries whose
        message is absent are passed over.
        """
        messages = messages.dropDuplicates(["message_id"])
        landed = 0
        while True:
            done = self.offsets()
            number = (done.agg(F.max("passo")).first()[0] or 0) + 1
            next_offset = done.groupBy("log_partition").agg(F.max("proximo").alias("next"))
            waiting = deliveries.join(next_offset, "log_partition", "left").where(F.col("log_offset") >= F.coalesce("next", F.lit(0)))
            # One row for each log partition of the broker.
            ends = [(r.log_partition, r.least, min(r.least + step, r.most + 1)) for r in
                    waiting.groupBy("log_partition").agg(F.min("log_offset").alias("least"), F.max("log_offset").alias("most")).collect()]
            if not ends:
                return landed
            span = self.spark.createDataFrame(ends, "log_partition long, begin long, end long")
            now = deliveries.join(span, "log_partition").where((F.col("log_offset") >= F.col("begin")) & (F.col("log_offset") < F.col("end")))
            now = now.select("message_id", "arrival_time").join(messages, "message_id").repartitionByRange("arrival_time").sortWithinPartitions("arrival_time")
            now = now.withColumn("remessa", batch_of(batch_size)).persist()
            landed += sum(write_batch(now, number, f"{self.base}/entregas", f"{self.base}/quarentena", ["arrival_time", "remessa"]))
            now.unpersist()
            confirmed = span.select(F.lit(number).cast("long").alias("passo"), "log_partition", F.col("end").alias("proximo"))
            confirmed.coalesce(1).write.mode("append").parquet(f"{self.base}/offsets")

    def deliveries(self) -> DataFrame:
        """(arrival_time, decodificada) of every landed delivery."""
        read = self.spark.read.schema("arrival_time timestamp, lote long")
        parts = [
            read.parquet(path).select("arrival_time", F.lit(good).alias("decodificada"))
            for path, good in ((f"{self.base}/entregas", True), (f"{self.base}/quarentena", False))
            if is_folder(self.spark, path)
        ]
        if not parts:
            return self.spark.createDataFrame([], "arrival_time timestamp, decodificada boolean")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def delivery_runs(deliveries: DataFrame, batch_size: int, idle_seconds: float) -> DataFrame:
    """(inicio, fim, entregas, lotes, linhas, quarentena) for each run: deliveries
    that follow each other within ``idle_seconds``.

    Two deliveries in one slot of that length always belong together. So rows are
    first summed up by slot, which costs one row for each slot however many
    deliveries it has, and only slots are put in order: within each day, and the
    days by one row each.
    """
    idle = max(int(idle_seconds * SECOND), 1)
    arrived = F.unix_micros("arrival_time")
    slots = deliveries.groupBy(F.floor(arrived / idle).alias("slot")).agg(
        F.min(arrived).alias("first"), F.max(arrived).alias("last"), F.count("*").alias("n"), F.count_if("decodificada").alias("good")
    )
    slots = slots.withColumn("day", F.floor(F.col("first") / (86_400 * SECOND)))
    in_day, days = Window.partitionBy("day").orderBy("slot"), Window.orderBy("day")
    earlier = slots.groupBy("day").agg(F.max("last").alias("day_last")).withColumn("before", F.lag("day_last").over(days)).select("day", "before")
    slots = slots.join(earlier, "day").withColumn("gap", F.col("first") - F.coalesce(F.lag("last").over(in_day), "before"))
    new = F.coalesce(F.col("gap") > int(idle_seconds * SECOND), F.lit(True)).cast("long")
    slots = slots.withColumn("new", new)
    started = slots.groupBy("day").agg(F.sum("new").alias("day_new")).withColumn("runs", F.sum("day_new").over(days) - F.col("day_new")).select("day", "runs")
    run = F.col("runs") + F.sum("new").over(in_day)
    return (
        slots.join(started, "day").withColumn("run", run).groupBy("run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("good").alias("good"))
        .select(
            F.timestamp_micros("first").alias("inicio"), F.timestamp_micros("last").alias("fim"), F.col("n").alias("entregas"),
            F.ceil(F.col("n") / batch_size).alias("lotes"), F.col("good").alias("linhas"), (F.col("n") - F.col("good")).alias("quarentena"),
        )
    )
