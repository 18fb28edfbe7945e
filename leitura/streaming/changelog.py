"""How the literacy indicator moved from day to day as deliveries arrived.

Three tables carry the work on from run to run: which records became a student's
best one, what that added to and took from the sums of each group, and the changes
of the rates that follow. A run starts at the first day that has deliveries it
doesn't know, and writes that day and all later ones into folders of its own. Its
last step lists these days as its own, so readers meet all of a run or nothing of
it, and a run that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from leitura.functions import ratio_percent
from leitura.operators.clean import keep_best
from leitura.plans import literacy as lit
from leitura.sources.catalog import replace_view
from leitura.sources.tables import is_folder
from leitura.streaming.dedup import LANDED_SCHEMA, record_order, record_rank
from leitura.streaming.events import LANDED_COLUMNS, decode_events

GROUP = ["ano", "id_municipio", "rede"]

# Weights are summed as decimals: what is added and later taken away leaves exactly nothing.
_WEIGHT = "decimal(28,15)"

_BEST = StructType([StructField("novo", LANDED_SCHEMA), StructField("anterior", LANDED_SCHEMA), StructField("passo", LongType()), StructField("dia", DateType())])
_KEYS = "ano long, id_municipio string, rede string"
_SUMS = f"{_KEYS}, alunos long, peso decimal(38,15), alfabetizados decimal(38,15), sem_peso long, passo long, dia date"
_CHANGES = f"{_KEYS}, qtd_anterior long, qtd_alunos long, indicador_anterior double, indicador_alfabetizacao double, passo long, dia date"


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / 86_400_000_000).cast("int"))


def new_best_records(rows: DataFrame, known: DataFrame) -> DataFrame:
    """(novo, anterior, dia) for each day on which a student and year got a better record.

    ``rows`` are landed records with their ``dia``; ``known`` are the best records
    of earlier days. Each day is first cut to one record for each student and year.
    """
    daily = keep_best(rows, [*lit.STUDENT_KEY, "dia"], record_order()).withColumn("fresh", F.lit(True))
    keys = rows.select(*[F.col(c).alias(f"k_{c}") for c in lit.STUDENT_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in lit.STUDENT_KEY]
    daily = daily.unionByName(known.join(keys, same, "left_semi").withColumn("fresh", F.lit(False)))
    so_far = Window.partitionBy(*lit.STUDENT_KEY).orderBy("dia")
    best = daily.select("dia", "fresh", *lit.STUDENT_KEY, F.min_by(F.struct(*LANDED_COLUMNS), record_rank()).over(so_far).alias("novo"))
    best = best.withColumn("anterior", F.lag("novo").over(so_far))
    return best.where(F.col("fresh") & ~F.col("novo").eqNullSafe(F.col("anterior"))).select("novo", "anterior", "dia")


def sum_changes(best: DataFrame) -> DataFrame:
    """What each day's new best records add to the sums of their group, less what
    the records they replace had added to theirs."""
    sides = F.array(F.struct(F.col("novo").alias("r"), F.lit(1).alias("sign")), F.struct(F.col("anterior").alias("r"), F.lit(-1).alias("sign")))
    rows = best.select("dia", F.inline(sides)).where("r is not null").select("dia", "sign", "r.*")
    rows = lit.flag_students(rows, keep=("dia", "sign"))
    weight, valid, sign = F.col("peso_aluno"), F.coalesce("registro_valido", F.lit(False)), F.col("sign")
    literate = valid & F.coalesce("alfabetizado_calculado", F.lit(False))
    exact = weight.try_cast(_WEIGHT)

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.when(sign > 0, exact).otherwise(-exact))), F.lit(0)).cast("decimal(38,15)")

    return rows.groupBy(*GROUP, "dia").agg(
        F.sum(sign).alias("alunos"), total(valid).alias("peso"), total(literate).alias("alfabetizados"),
        F.coalesce(F.sum(F.when(valid & weight.isNotNull() & exact.isNull(), sign)), F.lit(0)).cast("long").alias("sem_peso"),
    )


def rate_changes(sums: DataFrame) -> DataFrame:
    """Groups whose count or rounded rate at the end of a day differs from the day before.

    A valid record whose weight is no finite number makes its group's rate NaN.
    """
    so_far = Window.partitionBy(*GROUP).orderBy("dia")
    running = sums.select("dia", *GROUP, *[F.sum(c).over(so_far).alias(c) for c in ("alunos", "peso", "alfabetizados", "sem_peso")])
    rate = F.when(F.col("sem_peso") > 0, F.lit(float("nan"))).otherwise(ratio_percent(F.col("alfabetizados").cast("double"), F.col("peso").cast("double")))
    rated = running.select("dia", *GROUP, F.col("alunos").alias("qtd_alunos"), rate.alias("indicador_alfabetizacao"))
    rated = rated.withColumns({
        "qtd_anterior": F.coalesce(F.lag("qtd_alunos").over(so_far), F.lit(0).cast("long")),
        "indicador_anterior": F.lag("indicador_alfabetizacao").over(so_far),
    })
    same = (F.col("qtd_anterior") == F.col("qtd_alunos")) & F.col("indicador_anterior").eqNullSafe(F.col("indicador_alfabetizacao"))
    return rated.where(~same).select("dia", *GROUP, "qtd_anterior", "qtd_alunos", "indicador_anterior", "indicador_alfabetizacao")


class IndicatorHistory:
    """The stored tables in the folder ``base``. One job at a time may update them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _read(self, name: str, schema: str | StructType) -> DataFrame:
        path = f"{self.base}/{name}"
        if not is_folder(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def days(self) -> DataFrame:
        """(dia, passo, mensagens): the run that each day's rows come from, and how
        many messages were delivered that day."""
        rows = self._read("dias", "dia date, passo long, mensagens long")
        return rows.groupBy("dia").agg(F.max(F.struct("passo", "mensagens")).alias("last")).select("dia", "last.*")

    def _known(self, name: str, schema: str | StructType) -> DataFrame:
        """The rows of finished runs that no later run has replaced."""
        return self._read(name, schema).join(self.days().select("dia", "passo"), ["dia", "passo"], "left_semi")

    def _write(self, rows: DataFrame, name: str, run: int) -> None:
        # A first load can put most rows into one day; rebalancing splits it.
        rows.hint("rebalance", "dia").write.mode("overwrite").partitionBy("dia").parquet(f"{self.base}/{name}/passo={run}")

    def changes(self) -> DataFrame:
        """The log: every change of a group's count or rate, with its day."""
        return self._known("mudancas", _CHANGES).select("dia", *GROUP, "qtd_anterior", "qtd_alunos", "indicador_anterior", "indicador_alfabetizacao")

    def show(self, view: str) -> None:
        """Let the catalog's ``view`` show the log."""
        latest = f"SELECT dia, max(passo) AS passo FROM parquet.`{self.base}/dias` GROUP BY dia"
        replace_view(self.spark, view, f"SELECT * FROM parquet.`{self.base}/mudancas` LEFT SEMI JOIN ({latest}) USING (dia, passo)")

    def current(self) -> DataFrame:
        """Count and rate of every group that has records after the last day."""
        last = F.max_by(F.struct("qtd_alunos", "indicador_alfabetizacao"), "dia").alias("last")
        return self.changes().groupBy(*GROUP).agg(last).select(*GROUP, "last.*").where("qtd_alunos > 0")

    def update(self, deliveries: DataFrame, messages: DataFrame) -> None:
        """Take in the ``deliveries`` (message_id, arrival_time) that are new.

        Copies in ``messages`` count once, and deliveries whose message is absent
        are passed over until it is there.
        """
        messages = messages.dropDuplicates(["message_id"])
        delivered = deliveries.select("message_id", utc_day("arrival_time").alias("dia")).distinct().join(messages.select("message_id"), "message_id", "left_semi")
        counts = delivered.groupBy("dia").agg(F.count("*").alias("mensagens"))
        # One row for each day.
        start = counts.join(self.days(), ["dia", "mensagens"], "left_anti").agg(F.min("dia")).first()[0]
        if start is None:
            return
        run = (self.days().agg(F.max("passo")).first()[0] or 0) + 1
        fresh, mine = F.col("dia") >= F.lit(start), F.col("passo") == run
        first = delivered.where(fresh).groupBy("message_id").agg(F.min("dia").alias("dia"))
        rows, _ = decode_events(messages)
        rows = rows.join(first, "message_id").select(*LANDED_COLUMNS, "dia")
        self._write(new_best_records(rows, self._known("melhores", _BEST).where(~fresh).select("novo.*", "dia")), "melhores", run)
        self._write(sum_changes(self._read("melhores", _BEST).where(mine)), "somas", run)
        sums = self._known("somas", _SUMS).where(~fresh).unionByName(self._read("somas", _SUMS).where(mine))
        self._write(rate_changes(sums).where(fresh), "mudancas", run)
        done = counts.where(fresh).select("dia", F.lit(run).cast("long").alias("passo"), "mensagens")
        done.coalesce(1).write.mode("append").parquet(f"{self.base}/dias")
