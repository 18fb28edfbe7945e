"""The landed event table and the delivery log, on made-up events in several
files: sources that grow or change, merged files, and stops in the middle."""

from __future__ import annotations

import datetime
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leitura.plans import stream_jobs
from leitura.streaming import deliveries as log_of
from leitura.streaming.deliveries import DeliveryLog, delivery_runs
from tests.helpers import rows_of
from tests.test_streaming import _payload, _record, _write_events


def _messages(ids, years=(2023, 2024)):
    return [(i, _payload(_record(years[i % 2], "1", f"s{i}", 700.0 + i % 90, 1.0))) for i in ids]


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def _table(spark):
    return spark.table("bronze.alunos_streaming")


def test_landing_follows_the_source(spark, root):
    source = f"{root}/eventos_alunos.parquet"
    _write_events(spark, source, _messages(range(30)) + [(99, b"{broken")])
    assert stream_jobs.decode_events(spark, root).count() == 30
    # Another job finds everything landed; a new file adds its rows.
    stream = stream_jobs.landed_stream(spark, root)
    assert stream.land(None).landed == 0
    _write_events(spark, source, _messages(range(5)))
    assert stream_jobs.land_microbatches(spark, root).count() == 35
    assert [r.linhas for r in stream.runs().orderBy("execucao").collect()] == [30, 0, 5]
    assert _table(spark).count() == 35 and stream.quarantined().count() == 1
    # The table is replaced by a smaller one: old rows go.
    spark.createDataFrame([], stream_jobs.Sources(spark, root).eventos.schema).coalesce(1).write.mode("overwrite").parquet(source)
    assert stream_jobs.drain_and_resume(spark, root, idle_timeout=0.5).collect() == []
    assert _table(spark).count() == 0
    _write_events(spark, source, _messages(range(7)))
    assert {r.ano: r.linhas for r in stream_jobs.drain_and_resume(spark, root, idle_timeout=0.5).collect()} == {2023: 4, 2024: 3}
    assert {(r.ano, r.quarentena, r.linhas) for r in stream_jobs.land_event_stream(spark, root, 0.5).collect()} == {(2023, False, 4), (2024, False, 3), (None, True, 0)}


def test_a_file_that_grows_is_landed_whole(spark, tmp_path):
    import shutil

    made = []
    for n in (10, 25):
        folder = str(tmp_path / f"n{n}")
        _write_events(spark, folder, _messages(range(n)))
        made.append(next((tmp_path / f"n{n}").glob("*.parquet")))
    root = tmp_path / "one"
    root.mkdir()
    for path, n in zip(made, (10, 25)):
        shutil.copyfile(path, root / "eventos_alunos.parquet")
        assert stream_jobs.decode_events(spark, str(root)).count() == n


def test_small_files_are_merged(spark, root):
    source = f"{root}/eventos_alunos.parquet"
    for ids in (range(20), range(10, 30), range(5)):
        _write_events(spark, source, _messages(ids, (2024, None)))
    landed = stream_jobs.land_microbatches(spark, root, lote=4, max_files_per_trigger=1)
    before, open_query = rows_of(landed), _table(spark)
    assert len(_table(spark).inputFiles()) >= 12
    merged = {r.ano: (r.linhas, r.arquivos) for r in stream_jobs.compact_landed_events(spark, root).collect()}
    assert merged == {2024: (23, 1), None: (22, 1)}
    stream = stream_jobs.landed_stream(spark, root)
    assert rows_of(stream.rows().select(*landed.columns)) == before == rows_of(_table(spark).select(*landed.columns))
    # A query that began before still reads its own files.
    assert open_query.count() == 45
    assert stream_jobs.compact_landed_events(spark, root).count() == 2 and stream.state().execucao == 4
    # Landing goes on, and merging takes the new rows in.
    _write_events(spark, source, _messages([7, 8], (2024, None)))
    assert stream_jobs.land_microbatches(spark, root).count() == 47 == _table(spark).count()
    merged = {r.ano: (r.linhas, r.arquivos) for r in stream_jobs.compact_landed_events(spark, root, tamanho_alvo=2_000).collect()}
    assert {year: n for year, (n, _) in merged.items()} == {2024: 24, None: 23}
    assert _table(spark).count() == 47


def _deliveries(spark, root, rows):
    """rows: (message, partition, offset, seconds after the start)."""
    start = datetime.datetime(2025, 3, 3, 23, 59, 0)
    made = [(i, m, p, o, start + datetime.timedelta(seconds=t)) for i, (m, p, o, t) in enumerate(rows)]
    schema = "delivery_id long, message_id long, log_partition long, log_offset long, arrival_time timestamp"
    spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{root}/entregas_eventos.parquet")


def test_replay_of_the_delivery_log(spark, root):
    _write_events(spark, f"{root}/eventos_alunos.parquet", _messages(range(6)) + _messages([1]) + [(9, b"{broken")])
    # 15 seconds apart is still one run; message 50 is absent; the third run is after midnight.
    first = [(0, 0, 0, 0), (1, 1, 0, 15), (9, 0, 1, 15), (50, 1, 1, 25), (2, 0, 2, 30), (3, 0, 3, 45.000001), (1, 1, 2, 70)]
    _deliveries(spark, root, first)
    report = lambda **k: [(r.inicio.second, r.fim.second, r.entregas, r.lotes, r.linhas, r.quarentena) for r in stream_jobs.replay_delivery_log(spark, root, **k).orderBy("inicio").collect()]
    assert report(lote=3) == [(0, 30, 4, 2, 3, 1), (45, 45, 1, 1, 1, 0), (10, 10, 1, 1, 1, 0)]
    assert [r[3] for r in report()] == [1, 1, 1] and [r[2] for r in report(ocioso=100)] == [6]
    _deliveries(spark, root, [(4, 1, 3, 71), (1, 0, 4, 300)])
    assert [r[2] for r in report()] == [4, 1, 2, 1]


def test_replay_resumes_after_a_stop(spark, root, monkeypatch):
    _write_events(spark, f"{root}/events", _messages(range(40)))
    messages = spark.read.parquet(f"{root}/events")
    rows = [(i % 40, i % 3, i // 3, i) for i in range(90)]
    _deliveries(spark, root, rows)
    log, source = DeliveryLog(spark, f"{root}/log"), spark.read.parquet(f"{root}/entregas_eventos.parquet")
    write = log_of.write_batch

    def stopped(batch, number, *rest):
        made = write(batch, number, *rest)
        if number == 2:
            raise RuntimeError("stopped after the write, before its offsets were noted")
        return made

    monkeypatch.setattr(log_of, "write_batch", stopped)
    with pytest.raises(RuntimeError):
        log.land(source, messages, 5, step=7)
    monkeypatch.setattr(log_of, "write_batch", write)
    assert log.land(source, messages, 5, step=7) == 90 - 3 * 7
    landed = spark.read.parquet(f"{root}/log/entregas")
    assert Counter(r.message_id for r in landed.collect()) == Counter(m for m, *_ in rows)
    assert log.deliveries().where(F.col("decodificada")).count() == 90 and log.land(source, messages) == 0


def test_a_file_holds_many_batches_of_the_delivery_log(spark, root):
    # Every tenth message is cut off on purpose.
    _write_events(spark, f"{root}/events", [(i, b"{") if i % 10 == 0 else m for i, m in enumerate(_messages(range(90)))])
    _deliveries(spark, root, [(i, i % 3, i // 3, i) for i in range(90)])
    DeliveryLog(spark, f"{root}/log").land(spark.read.parquet(f"{root}/entregas_eventos.parquet"), spark.read.parquet(f"{root}/events"), 2)
    good, bad = (spark.read.parquet(f"{root}/log/{part}") for part in ("entregas", "quarentena"))
    batches = Counter(r.remessa for r in good.select("remessa").union(bad.select("remessa")).collect())
    assert sum(batches.values()) == 90 and max(batches.values()) == 2 and bad.count() == 9
    assert len(good.inputFiles()) < len(batches) / 2


def test_runs_against_a_plain_loop(spark):
    import random

    draw = random.Random(4)
    at, times = 0, []
    for _ in range(400):
        at += draw.choice([0, 1, 5_000_000, 15_000_000, 15_000_001, 40_000_000, 30_000_000_000])
        times.append(at)
    want, last = [], None
    for t in times:
        if last is None or t - last > 15_000_000:
            want.append(0)
        want[-1] += 1
        last = t
    df = spark.createDataFrame([(t,) for t in times], "t long").select(F.timestamp_micros("t").alias("arrival_time"), F.lit(True).alias("decodificada"))
    assert [r.entregas for r in delivery_runs(df.repartition(5), 25, 15).orderBy("inicio").collect()] == want
