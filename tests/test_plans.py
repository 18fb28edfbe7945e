"""Physical plan checks: pruning, pushdown, partial aggregation, the
partial top-1, hash joins for the public-network rule, no Python in the
batch plans."""

from __future__ import annotations

import pytest

from leitura.plans import literacy as lit
from leitura.plans import queries
from leitura.plans.sources import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _indicator(spark, root):
    return lit.weighted_indicator(lit.clean_students(Sources(spark, root).alunos))


@pytest.mark.parametrize("name", ["indicator", "consolidated", "state_indicator", "score_quantiles"])
def test_no_python_in_batch_plans(spark, sf001, name):
    jobs = {
        "indicator": _indicator,
        "consolidated": queries.consolidated_view,
        "state_indicator": queries.state_indicator,
        "score_quantiles": queries.score_quantiles,
    }
    plan = _plan(jobs[name](spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_best_row_is_a_partial_and_final_top1(spark, sf001):
    plan = _plan(lit.clean_students(Sources(spark, sf001).alunos))
    # Records with a whole key are exchanged before they are sorted, others cut down first.
    assert plan.count("WindowGroupLimit") == 3
    above, whole, lacking = plan.split("Exchange hashpartitioning(")
    assert "WindowGroupLimit" in above and "Sort" not in whole.split("FileScan")[0]
    assert "WindowGroupLimit" in whole.split("FileScan")[1] and "WindowGroupLimit" in lacking


def test_indicator_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = _plan(_indicator(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_public_rule_stays_a_hash_join(spark, sf001):
    plan = _plan(queries.consolidated_view(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Pública" in plan and "HashJoin" in plan


def test_projection_and_filters_reach_the_scan(spark, sf001):
    plan = _plan(queries.slice_filter(spark, sf001))
    assert "WindowGroupLimit" in plan
    plan = _plan(queries.rows_per_year(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<ano:bigint>" in scan
    plan = _plan(queries.filter_by_dimension(spark, sf001, sigla_uf="EW"))
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2024)" in plan


def test_state_comparison_cleans_the_students_once(spark, sf001):
    assert "WindowGroupLimit" not in _plan(queries.municipality_vs_state(spark, sf001))
