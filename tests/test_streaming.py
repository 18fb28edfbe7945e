"""Event encoding, decoding and the Structured Streaming jobs, on made-up
events written as several files so that micro-batches and restarts can be
exercised."""

from __future__ import annotations

import datetime
import json
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from leitura.plans import literacy as lit
from leitura.streaming.events import EVENT_SCHEMA, LANDED_COLUMNS, decode_events, encode_events
from tests import golden
from tests.helpers import rows_of

T0 = datetime.datetime(2025, 3, 3, 8, 0, 0)


def _record(ano, mun, aluno, score, weight, presenca="1", caderno="1", alf="1", rede="3"):
    return {"ano": ano, "id_municipio": mun, "id_escola": "e1", "id_aluno": aluno, "serie": "2", "rede": rede,
            "presenca": presenca, "preenchimento_caderno": caderno, "alfabetizado": alf,
            "proficiencia": score, "peso_aluno": weight, "ts_submissao": "2025-03-03T05:00:00"}


def _payload(rec) -> bytes:
    # Made-up payloads in the broker's format: NaN as a bare token.
    return json.dumps(rec, allow_nan=True).encode("utf-8")


def _write_events(spark, folder, messages):
    """messages: list of (message_id, payload bytes)."""
    rows = [(mid, T0 + datetime.timedelta(seconds=i), "RO", "2024", bytearray(p)) for i, (mid, p) in enumerate(messages)]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def base(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def test_encode_then_decode_returns_the_records(spark):
    records = golden.students(spark).unionByName(
        spark.createDataFrame([(2024, "1100015", "e1", "z9", "2", "3", "1", "1", "1", float("nan"), 1.5)], golden.STUDENTS_SCHEMA)
    )
    events = encode_events(records, "2025-03-03T05:31:47", "RO", "2024")
    assert events.where(F.col("value").contains('"proficiencia":NaN')).count() == 1
    assert events.where(F.col("value").contains('"proficiencia":null')).count() == 3
    decoded, bad = decode_events(events.withColumn("message_id", F.lit(1).cast("long")).withColumn("publish_time", F.current_timestamp()))
    assert bad.count() == 0
    want = rows_of(records.withColumn("ts_submissao", F.lit("2025-03-03T05:31:47")))
    assert rows_of(decoded.select(*LANDED_COLUMNS)) == want


def test_decoder_quarantines_bad_payloads(spark, base):
    good = _record(2024, "1", "s1", 750.5, 1.0)
    quoted = dict(good, id_aluno="s2", proficiencia="742.250000000", peso_aluno="2.5")
    words = dict(good, id_aluno="s3", proficiencia="n/a")
    missing = {k: v for k, v in good.items() if k != "peso_aluno"} | {"id_aluno": "s4"}
    messages = [
        (1, _payload(good)),
        (2, _payload(quoted)),
        (3, _payload(words)),
        (4, _payload(missing)),
        (5, _payload(dict(good, id_aluno="s5", proficiencia=float("nan")))),
        (6, _payload(good)[:40]),                      # truncated
        (7, b"\xff\xfe{\"ano\": 2024}"),               # not UTF-8
        (8, b"[1, 2, 3]"),                             # not an object
        (9, b'{"ano": 2024} junk'),                    # more than the object
        (10, b'{"ano": 2024}{"ano": 2024}'),
        (11, b'{"ano": 2024}, {"ano": 2024}'),
        (12, b"{'ano': 2024}"),                        # not JSON's quotes
    ]
    _write_events(spark, base, messages)
    decoded, bad = decode_events(spark.read.parquet(base))
    got = {r.id_aluno: r for r in decoded.collect()}
    assert sorted(got) == ["s1", "s2", "s3", "s4", "s5"]
    assert got["s2"].proficiencia == 742.25 and got["s2"].peso_aluno == 2.5
    assert got["s3"].proficiencia is None
    assert got["s4"].peso_aluno is None
    assert math.isnan(got["s5"].proficiencia)
    assert sorted(r.message_id for r in bad.collect()) == [6, 7, 8, 9, 10, 11, 12]


def test_late_deliveries(spark, base):
    """Made-up deliveries: a worse copy is late only after a better one."""
    from datetime import datetime, timedelta

    from leitura.plans import stream_jobs

    copies = {1: ("a", 700.0), 2: ("a", 800.0), 3: (None, 710.0), 4: (None, 720.0), 5: ("c", 700.0)}
    _write_events(spark, f"{base}/eventos_alunos.parquet", [(i, _payload(_record(2024, "1", *c, 1.0))) for i, c in copies.items()] + [(6, b"{broken")])
    start = datetime(2025, 3, 3, 5)
    # (message, minutes after the start, late)
    arrivals = [(1, 0, 0), (2, 1, 0), (1, 1, 0), (1, 2, 1), (2, 90, 0), (1, 200, 1), (4, 5, 0), (3, 5, 0), (3, 300, 1), (5, 9, 0), (5, 10, 0), (6, 1, 0), (7, 1, 0)]
    rows = [(i, m, start + timedelta(minutes=t)) for i, (m, t, _) in enumerate(arrivals)]
    spark.createDataFrame(rows, "delivery_id long, message_id long, arrival_time timestamp").write.parquet(f"{base}/entregas_eventos.parquet")
    got = stream_jobs.late_event_report(spark, base).collect()
    assert (sum(r.entregas for r in got), sum(r.atrasadas for r in got)) == (11, 3)


def test_published_events_decode_to_the_sample(spark, sf001):
    from leitura.plans import queries, stream_jobs

    stamp = "2025-03-03T05:31:47"
    events = stream_jobs.publish_events(spark, sf001, sigla_uf="EW", ano=2024, limite=300, stamp=stamp)
    assert events.count() == 300
    assert {(r.attr_uf, r.attr_ano) for r in events.select("attr_uf", "attr_ano").distinct().collect()} == {("EW", "2024")}
    decoded, bad = decode_events(events.withColumn("message_id", F.lit(0).cast("long")).withColumn("publish_time", F.current_timestamp()))
    assert bad.count() == 0
    sample = queries.bounded_sample(spark, sf001, sigla_uf="EW", ano=2024, limite=300)
    assert rows_of(decoded.select(*LANDED_COLUMNS)) == rows_of(sample.withColumn("ts_submissao", F.lit(stamp)))
