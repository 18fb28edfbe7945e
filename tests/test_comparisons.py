"""Reports beside targets, earlier years and sampling error, held against
plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from leitura.plans import comparisons, queries, stream_jobs
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources

SPACE = " \t\n\r\v\f"


def close(a, b, places=0.0101):
    return a is b is None or (a is not None and b is not None and (abs(a - b) < places or math.isnan(a) and math.isnan(b)))


@pytest.fixture(scope="module")
def states(spark, odd):
    found = {}
    for r in Sources(spark, odd).diretorio.collect():
        found[r.id_municipio] = min(r.sigla_uf, found.get(r.id_municipio, r.sigla_uf))
    return found


def test_state_targets_beside_results(spark, odd, states):
    targets = defaultdict(list)
    for r in queries.unpivot_state_targets(spark, odd).collect():
        targets[r.sigla_uf.strip(SPACE).upper(), r.rede, r.ano_meta].append((r.ano_referencia, r.meta_alfabetizacao))

    def target(state, network, year):
        return max(targets.get((state, network, year), [(0, None)]))[1]

    rows = comparisons.municipality_vs_state_target(spark, odd).collect()
    assert len(rows) == queries.weighted_indicator(spark, odd).count()
    assert any(r.meta_rede for r in rows) and any(r.meta_publica for r in rows)
    for r in rows:
        state = states.get(r.id_municipio)
        assert r.sigla_uf == state
        state = state and state.strip(SPACE).upper()
        assert r.meta_rede == target(state, r.rede, r.ano)
        assert r.meta_publica == (target(state, "Pública", r.ano) if r.rede in ("1", "2", "3") else None)
    results = comparisons.state_targets_vs_results(spark, odd).collect()
    assert results and all(r.meta_uf == target(r.sigla_uf, "Pública", r.ano) for r in results)
    assert all(r.atingiu_meta == (r.taxa_alfabetizacao is not None and r.taxa_alfabetizacao >= r.meta_uf) for r in results)


def test_change_is_split_into_its_drivers(spark, odd, states):
    units = defaultdict(dict)
    for r in queries.weighted_indicator(spark, odd).where("rede in ('2', '3') and ano in (2023, 2024) and peso_total > 0").collect():
        units[states.get(r.id_municipio), r.id_municipio, r.rede][r.ano] = (r.peso_total, r.peso_alfabetizados)
    rows = comparisons.indicator_change_drivers(spark, odd).collect()
    assert rows
    for r in rows:
        mine = [u for (state, *_), u in units.items() if state == r.sigla_uf]
        weight = {y: sum(u[y][0] for u in mine if y in u) for y in (2023, 2024)}
        rate = {y: 100 * sum(u[y][1] for u in mine if y in u) / weight[y] for y in (2023, 2024)}
        within = sum(
            (u[2023][0] / weight[2023] + u[2024][0] / weight[2024]) / 2 * 100 * (u[2024][1] / u[2024][0] - u[2023][1] / u[2023][0])
            for u in mine if len(u) == 2
        )
        assert close(r.taxa_2023, rate[2023]) and close(r.taxa_2024, rate[2024])
        assert close(r.efeito_desempenho, within) and close(r.efeito_composicao, rate[2024] - rate[2023] - within)


def test_interval_leaves_out_each_group_once(spark, sf0001):
    units = defaultdict(list)
    for r in lit.clean_students(Sources(spark, sf0001).alunos).collect():
        units[r.ano, r.id_municipio, r.rede].append(r)

    def rate(rows):
        total = sum(r.peso_aluno or 0 for r in rows if r.registro_valido)
        return 100 * sum(r.peso_aluno or 0 for r in rows if r.registro_valido and r.alfabetizado_calculado) / total if total else None

    got = comparisons.indicator_confidence(spark, sf0001).collect()
    assert len(got) == len(units)
    for r in got:
        rows = units[r.ano, r.id_municipio, r.rede]
        t = rate(rows)
        rates = [rate([s for s in rows if not (s.id_aluno or "").endswith(f"{g:02}")]) for g in range(100)]
        low = high = None
        if t is not None and None not in rates:
            margin = 1.96 * math.sqrt(0.99 * sum((x - t) ** 2 for x in rates))
            low, high = max(t - margin, 0), min(t + margin, 100)
        assert close(r.indicador_alfabetizacao, t) and close(r.limite_inferior, low) and close(r.limite_superior, high)
        n = sum(bool(s.registro_valido and s.peso_aluno) for s in rows)
        assert (r.alunos_ponderados, r.poucos_alunos) == (n, n < 30)


def test_streamed_records_are_reconciled_whole(spark, odd):
    rows = stream_jobs.stream_batch_reconciliation(spark, odd).collect()
    assert sum(r.registros_stream for r in rows) == stream_jobs.dedup_redeliveries(spark, odd).count()
    assert sum(r.registros_batch for r in rows) == queries.best_row_per_key(spark, odd).count()
    assert all(r.iguais + r.divergentes + r.so_no_stream == r.registros_stream for r in rows)
