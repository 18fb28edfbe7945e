"""Jobs over the student event stream, one function of (spark, root) each.

``root`` holds the delivered messages as the Parquet source
``eventos_alunos``; streaming jobs read it with Spark's file source. What they
land, and how far they got, is kept in a folder of the shared checkpoint folder
that follows from ``root``: started again, they take in what is new.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.functions import round2, safe_ratio
from leitura.operators import joins
from leitura.plans import layers
from leitura.plans import literacy as lit
from leitura.plans.queries import busiest_state, students_of_state
from leitura.plans.sources import DELIVERIES, EVENTS, Sources
from leitura.sources.catalog import ensure_database
from leitura.sources.progress import FollowedFiles
from leitura.sources.tables import stream_location
from leitura.sources.workspace import run_dir, shared_dir
from leitura.streaming.changelog import IndicatorHistory, utc_day
from leitura.streaming.dedup import best_of_log, log_best_records, merge_redeliveries, record_rank
from leitura.streaming.deliveries import DeliveryLog, delivery_runs
from leitura.streaming.events import (
    LANDED_COLUMNS,
    RECORD_FIELDS,
    decode_events as decode,
    encode_events as encode,
    mark_decodable,
)
from leitura.streaming.landed import TARGET_BYTES, LandedStream
from leitura.streaming.landing import IDLE_TIMEOUT, event_stream

def _home(spark: SparkSession, root: str, what: str) -> str:
    """The folder that belongs to the sources under ``root``, the same on every call."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/leitura/{what}/{source}"


def landed_stream(spark: SparkSession, root: str) -> LandedStream:
    """The landed table of the events under ``root``. All jobs that land them
    share it, so each delivery lands once whichever job comes first."""
    ensure_database(spark, layers.BRONZE, f"{layers.warehouse(spark)}/{layers.BRONZE}.db")
    return LandedStream(spark, _home(spark, root, "landing"), *stream_location(spark, root, EVENTS), f"{layers.BRONZE}.{layers.STREAM_TABLE}")


def _events(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, file_filter = stream_location(spark, root, EVENTS)
    return event_stream(spark, folder, file_filter, max_files_per_trigger)


def _decoded_batch(src: Sources) -> DataFrame:
    rows, _ = decode(src.eventos)
    return rows


def _per_year(df: DataFrame) -> DataFrame:
    return df.groupBy("ano").agg(F.count(F.lit(1)).alias("linhas"))


# ---------------------------------------------------------------- landing


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the delivered messages through the decoder; the decodable
    ones, typed, with message id and publish time (undecodable ones land in
    the quarantine)."""
    stream = landed_stream(spark, root)
    stream.land(idle_timeout=None)
    return stream.rows()


def land_microbatches(spark: SparkSession, root: str, lote: int = 25, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the stream into year-partitioned bronze, ``lote`` messages at a time,
    and read the landed table back (redeliveries kept).

    Each batch is a file of its own, so large logs want a larger ``lote``;
    ``compact_landed_events`` merges the files afterwards.
    """
    stream = landed_stream(spark, root)
    stream.land(idle_timeout=None, messages_per_file=lote, max_files_per_trigger=max_files_per_trigger)
    return stream.rows().select(*LANDED_COLUMNS)


def drain_and_resume(spark: SparkSession, root: str, idle_timeout: float = IDLE_TIMEOUT) -> DataFrame:
    """Drain the backlog and stop when idle, then resume from the same
    checkpoint until idle again: the second run lands only what arrived in
    between (nothing, on a table that does not grow). Returns the landed
    rows per year after both runs; ``landed_stream(spark, root).runs()`` has
    what each run landed."""
    stream = landed_stream(spark, root)
    stream.land(idle_timeout)
    stream.land(idle_timeout)
    return _per_year(stream.rows())


def land_event_stream(spark: SparkSession, root: str, idle_timeout: float = IDLE_TIMEOUT) -> DataFrame:
    """Consume the stream into bronze until idle: landed rows per year and
    the quarantined message count."""
    stream = landed_stream(spark, root)
    stream.land(idle_timeout)
    landed = _per_year(stream.rows()).select("ano", F.lit(False).alias("quarentena"), "linhas")
    bad = stream.quarantined().agg(F.count(F.lit(1)).alias("linhas")).select(
        F.lit(None).cast("long").alias("ano"), F.lit(True).alias("quarentena"), "linhas"
    )
    return landed.unionByName(bad)


def compact_landed_events(spark: SparkSession, root: str, tamanho_alvo: int = TARGET_BYTES) -> DataFrame:
    """Land what is new, then merge the small files of the landed table; rows and
    data files per year afterwards."""
    stream = landed_stream(spark, root)
    stream.land(idle_timeout=None)
    return stream.compact(tamanho_alvo)


def _delivery_home(spark: SparkSession, root: str, what: str) -> str:
    """The folder of a job that follows the messages and their delivery log; a
    fresh one when files of either have changed."""
    base = FollowedFiles(spark, _home(spark, root, what), *stream_location(spark, root, EVENTS)).folder()
    return FollowedFiles(spark, base, *stream_location(spark, root, DELIVERIES)).folder()


def replay_delivery_log(spark: SparkSession, root: str, lote: int = 25, ocioso: float = IDLE_TIMEOUT) -> DataFrame:
    """Land the broker's deliveries by their log offsets, and report the runs that
    a consumer would have made that stops after ``ocioso`` seconds without any:
    deliveries, batches of ``lote`` messages, and rows landed and set aside."""
    src = Sources(spark, root)
    log = DeliveryLog(spark, _delivery_home(spark, root, "replay"))
    log.land(src.entregas, src.eventos, lote)
    return delivery_runs(log.deliveries(), lote, ocioso)


# --------------------------------------------------------------- publishing


def _stamp_now() -> str:
    return datetime.now().strftime("%Y-%m-%dT%H:%M:%S")


def _write_event_log(spark: SparkSession, events: DataFrame, label: str) -> DataFrame:
    out = run_dir(spark, label) + "/eventos"
    events.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def encode_events(
    spark: SparkSession, root: str, sigla_uf: str | None = None, ano: int = 2024, stamp: str | None = None
) -> DataFrame:
    """Student records of one state and year as JSON events with a stamp and
    state and year attributes, written as a distributed event log."""
    src = Sources(spark, root)
    state = sigla_uf if sigla_uf is not None else busiest_state(src, ano)
    rows = students_of_state(src, state, ano)
    events = encode(rows, stamp or _stamp_now(), state, str(int(ano)))
    return _write_event_log(spark, events, "encode_events")


def publish_events(
    spark: SparkSession,
    root: str,
    sigla_uf: str | None = None,
    ano: int = 2024,
    limite: int = 500,
    stamp: str | None = None,
) -> DataFrame:
    """A bounded, ordered sample of one state's records for one year,
    published as JSON events to an event log."""
    from leitura.functions import asc_nulls_last_all

    src = Sources(spark, root)
    state = sigla_uf if sigla_uf is not None else busiest_state(src, ano)
    rows = joins.ordered_sample(students_of_state(src, state, ano), asc_nulls_last_all(lit.STUDENT_COLUMNS), limite)
    events = encode(rows, stamp or _stamp_now(), state, str(int(ano)))
    return _write_event_log(spark, events, "publish_events")


# ---------------------------------------------------------- deduplication


def dedup_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One record per student and year from the decodable delivered rows."""
    return merge_redeliveries(_decoded_batch(Sources(spark, root)).select(*LANDED_COLUMNS))


def merge_stream_students(spark: SparkSession, root: str) -> DataFrame:
    """Batch records and landed stream records merged into one cleaned row
    per student and year; replaces silver.alunos_tratados from both
    sources."""
    src = Sources(spark, root)
    stream_rows = _decoded_batch(src).select(*RECORD_FIELDS)
    merged = lit.clean_students(src.alunos.select(*RECORD_FIELDS).unionByName(stream_rows))
    return layers.publish(merged, layers.SILVER, "alunos_tratados")


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows, distinct messages, malformed messages, distinct
    records and the redelivery factor of the event stream."""
    src = Sources(spark, root)
    marked = mark_decodable(src.eventos)
    per_message = marked.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("n"), F.max((~F.col("__decodable")).cast("int")).alias("bad")
    )
    messages = per_message.agg(
        F.sum("n").cast("long").alias("linhas"),
        F.count(F.lit(1)).alias("mensagens"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("malformadas"),
    )
    rows, _ = decode(src.eventos)
    records = rows.select("id_aluno", "ano").distinct().agg(F.count(F.lit(1)).alias("registros"))
    return messages.select(
        "linhas", "mensagens", "malformadas",
        records.scalar().alias("registros"),
        round2(safe_ratio("linhas", "mensagens")).alias("fator_reentrega"),
    )


def stream_batch_reconciliation(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """Per year, how many streamed student records agree with the batch load,
    differ from it, or are missing there.

    Numbers agree within ``tolerance``, since some messages carry them as
    rounded text; text must be equal. NULL agrees with NULL only.
    """
    src = Sources(spark, root)
    text = ["id_municipio", "id_escola", "serie", "rede", "presenca", "preenchimento_caderno", "alfabetizado"]
    numbers = ["proficiencia", "peso_aluno"]

    def side(rows: DataFrame, mark: str) -> DataFrame:
        values = [F.col(c).cast("string").alias(f"{mark}_{c}") for c in text] + [F.col(c).cast("double").alias(f"{mark}_{c}") for c in numbers]
        return rows.select(*[F.col(c).alias(f"{mark}_{c}") for c in lit.STUDENT_KEY], *values, F.lit(True).alias(mark))

    batch = side(lit.best_student_rows(src.alunos), "b")
    stream = side(merge_redeliveries(_decoded_batch(src)), "s")
    same = F.lit(True)
    for c in text + numbers:
        b, s = F.col(f"b_{c}"), F.col(f"s_{c}")
        close = F.coalesce(F.abs(b - s) <= tolerance, F.lit(False)) if c in numbers else F.lit(False)
        same = same & (b.eqNullSafe(s) | close)
    key = [F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")) for c in lit.STUDENT_KEY]
    in_batch, in_stream = F.col("b").isNotNull(), F.col("s").isNotNull()
    return (
        batch.join(stream, key, "full")
        .groupBy(F.coalesce("b_ano", "s_ano").alias("ano"))
        .agg(
            F.count_if(in_batch).alias("registros_batch"),
            F.count_if(in_stream).alias("registros_stream"),
            F.count_if(in_batch & in_stream & same).alias("iguais"),
            F.count_if(in_batch & in_stream & ~same).alias("divergentes"),
            F.count_if(in_stream & ~in_batch).alias("so_no_stream"),
        )
    )


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day, how many delivered stream rows arrived after a better
    copy of the same record had already landed.

    Each delivery is held against the best copy that arrived before it: among
    the deliveries of the same hour by a window, and over all earlier hours by
    one best copy each. No task handles more than an hour of one record, also
    where many rows lack a student id.
    """
    src = Sources(spark, root)
    messages, _ = decode(src.eventos.dropDuplicates(["message_id"]))

    rank = record_rank().alias("rank")
    arrived = F.unix_micros(F.col("arrival_time").cast("timestamp")).alias("arrived")
    deliveries = src.entregas.select("message_id", arrived).join(messages.select("message_id", "publish_time", *lit.STUDENT_KEY, rank), "message_id")
    deliveries = deliveries.withColumn("hour", F.floor(F.col("arrived") / 3_600_000_000))

    record = Window.partitionBy(*lit.STUDENT_KEY)
    hours = deliveries.groupBy(*lit.STUDENT_KEY, "hour").agg(F.min("rank").alias("best"))
    hours = hours.select(
        *[F.col(c).alias(f"h_{c}") for c in [*lit.STUDENT_KEY, "hour"]],
        F.min("best").over(record.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("best_before"),
    )
    within = Window.partitionBy(*lit.STUDENT_KEY, "hour").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    held = deliveries.withColumn("best_within", F.min("rank").over(within))
    held = held.join(hours, [F.col(c).eqNullSafe(F.col(f"h_{c}")) for c in [*lit.STUDENT_KEY, "hour"]])
    late = (F.col("best_before") < F.col("rank")) | (F.col("best_within") < F.col("rank"))
    return held.groupBy(utc_day("publish_time").alias("dia")).agg(F.count(F.lit(1)).alias("entregas"), F.count_if(late).alias("atrasadas"))


# ----------------------------------------------------- incremental results


def _current_students(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the best records after streaming what is new."""
    base = FollowedFiles(spark, _home(spark, root, "melhores"), *stream_location(spark, root, EVENTS)).folder()
    log_best_records(_events(spark, root), f"{base}/melhores", f"{base}/checkpoint")
    return lit.flag_students(best_of_log(spark, f"{base}/melhores"))


def stream_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Weighted indicator kept current over the deduplicated event stream."""
    return lit.weighted_indicator(_current_students(spark, root))


def stream_yearly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Yearly quality counts kept current over the deduplicated event stream."""
    return lit.yearly_quality(_current_students(spark, root))


def indicator_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Keep the municipal indicator current with the delivery log, and tell for each
    day which counts and rates changed, from what to what.

    Replaces ``silver.indicador_stream`` with the current indicator; the log of
    changes is ``silver.indicador_stream_mudancas``.
    """
    src = Sources(spark, root)
    history = IndicatorHistory(spark, _delivery_home(spark, root, "mudancas"))
    history.update(src.entregas, src.eventos)
    layers.publish(history.current(), layers.SILVER, "indicador_stream")
    if not history.changes().isEmpty():
        history.show(f"{layers.SILVER}.indicador_stream_mudancas")
    return history.changes()
