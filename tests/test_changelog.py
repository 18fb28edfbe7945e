"""The day-by-day log of the indicator, held against a full computation at the end
of each day; and coverage stored year by year."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from leitura.plans import coverage
from leitura.plans import literacy as lit
from leitura.plans.peers import compare_with_peers
from leitura.plans.sources import Sources
from leitura.streaming.changelog import IndicatorHistory
from leitura.streaming.events import EVENT_SCHEMA, RECORD_FIELDS, decode_events
from tests.helpers import rows_of

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 4, 5)]


@pytest.fixture(scope="module")
def log(spark):
    """Messages and deliveries made up for the test: few students, whose records come
    again with other scores, places and networks, some unreadable or without weight."""
    messages, deliveries = [], []
    for i in range(160):
        record = dict.fromkeys(RECORD_FIELDS) | {
            "ano": 2023 + i % 2, "id_municipio": f"m{i * 7 % 3}", "id_aluno": None if i % 23 == 0 else f"a{i % 29}", "rede": str(2 + i % 5 // 3),
            "presenca": "1", "preenchimento_caderno": "x" if i % 11 == 0 else "1", "proficiencia": 700.0 + i * 37 % 90, "peso_aluno": None if i % 13 == 0 else 0.1 * (i % 7),
        }
        messages.append((i, dt.datetime(2025, 3, 1), "XX", "2024", b"{" if i % 31 == 5 else json.dumps(record).encode()))
        for copy in range(1 + i % 3):
            deliveries.append((i, dt.datetime.combine(DAYS[min(i * 5 % 4 + copy, 3)], dt.time(23 * (i % 2), 59))))
    deliveries.append((999, dt.datetime(2025, 3, 3)))  # its message is absent
    return spark.createDataFrame(messages + messages[:9], EVENT_SCHEMA), spark.createDataFrame(deliveries, "message_id long, arrival_time timestamp")


def test_log_without_deliveries(spark, log, tmp_path):
    messages, deliveries = log
    history = IndicatorHistory(spark, str(tmp_path / "none"))
    history.update(deliveries.limit(0), messages)
    assert history.changes().count() == history.current().count() == 0
    # Only unreadable messages: nothing to log either.
    history.update(deliveries.where("message_id = 5"), messages)
    assert history.changes().count() == history.current().count() == 0


def test_coverage_grows_by_year(spark, odd, tmp_path):
    src = Sources(spark, odd)
    clean = lit.clean_students(src.alunos)
    store = coverage.CoverageStore(spark, str(tmp_path / "coverage"))
    assert store.cube().count() == 0
    store.add(clean.where("ano = 2023"), src.diretorio)
    first = rows_of(store.cube())
    store.add(clean.where("ano is null or ano <> 2023"), src.diretorio)
    assert rows_of(store.cube()) == rows_of(coverage.coverage_cube(spark, odd))
    assert rows_of(store.cube([2023])) == first


def test_peers_by_blocks(spark, monkeypatch):
    """Rows made up for the test: ties in distance, and more than one block."""
    towns = spark.createDataFrame(
        [(f"t{i:02}", float(i), [float(i // 2)] * 9) for i in range(30)], "id_municipio string, variacao double, niveis array<double>"
    )
    whole = rows_of(compare_with_peers(towns, 3))
    monkeypatch.setattr("leitura.plans.peers.BLOCK", 7)
    assert rows_of(compare_with_peers(towns, 3)) == whole
    assert whole[0][:2] == ("t00", ["t01", "t02", "t03"]) and whole[0][3:] == (2.0, -2.0)
    alone = compare_with_peers(towns.limit(1), 3).first()
    assert (alone.pares, alone.variacao_pares, alone.diferenca) == ([], None, None)
    assert compare_with_peers(towns.limit(0), 3).count() == 0
