"""Approximate aggregates and learning jobs, checked against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from leitura.plans import models as learning
from leitura.plans import queries
from leitura.plans.sources import Sources
from tests.conftest import data_dir


def test_approx_distinct_within_three_percent(spark, sf001):
    got = {r.ano: r for r in queries.approx_distinct_students(spark, sf001).collect()}
    al = Sources(spark, sf001).alunos.where("ano IS NOT NULL")
    exact = {r.ano: (r.n, r.d) for r in al.groupBy("ano").agg(F.count("*").alias("n"), F.countDistinct("id_aluno").alias("d")).collect()}
    assert set(got) == set(exact)
    for ano, (n, d) in exact.items():
        assert got[ano].linhas == n
        assert abs(got[ano].alunos_estimados - d) <= 0.03 * d


def test_quantiles_within_rank_window(spark, sf001):
    q = queries.score_quantiles(spark, sf001).toPandas()
    src = Sources(spark, sf001)
    from leitura.plans import literacy as lit

    clean = lit.clean_students(src.alunos).where("registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)")
    states = lit.unit_attribute(src.diretorio, "sigla_uf")
    scores = clean.join(states, "id_municipio", "left").select("ano", "sigla_uf", "proficiencia").toPandas()
    # NULL year and NULL state are groups of their own.
    for df in (q, scores):
        df["g_ano"] = df.ano.fillna(-1).astype(int)
        df["g_uf"] = df.sigla_uf.fillna("<null>")
    for _, row in q.iterrows():
        grp = scores[(scores.g_ano == row.g_ano) & (scores.g_uf == row.g_uf)]
        vals = np.sort(grp.proficiencia.to_numpy())
        n = len(vals)
        assert n == row.n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            target = int(np.ceil(p * n))
            lo, hi = max(1, int(np.floor(target - 0.01 * n))), min(n, int(np.ceil(target + 0.01 * n)))
            assert vals[lo - 1] <= row[name] <= vals[hi - 1]


def test_clusters_are_a_lloyd_fixed_point(spark, sf001):
    out = learning.vulnerability_clusters(spark, sf001).toPandas()
    src = Sources(spark, sf001)
    from leitura.plans import literacy as lit

    feats = learning.municipal_features(lit.clean_students(src.alunos), 2024).dropna().toPandas()
    cols = learning.CLUSTER_FEATURES
    z = (feats[cols] - feats[cols].mean()) / feats[cols].std(ddof=0)
    z["id_municipio"] = feats.id_municipio
    df = z.merge(out, on="id_municipio")
    assert len(df) == len(feats) == len(out)
    k = df.grupo.nunique()
    assert k == min(5, len(df)) and set(df.grupo) == set(range(k))
    means = df.groupby("grupo")[cols].mean()
    d = ((df[cols].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), df.grupo.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_risk_model_beats_the_base_rate(spark):
    root = data_dir("sf0.1")
    out = learning.target_risk_model(spark, root).toPandas()
    assert set(out.conjunto) == {"treino", "teste"}
    assert (out.conjunto == "teste").eq(out.id_municipio.str[-1].isin(list("012"))).all()
    test = out[out.conjunto == "teste"].sort_values("risco", ascending=False)
    y = test.em_risco.to_numpy().astype(bool)
    hits = np.cumsum(y)
    ap = (hits[y] / (np.flatnonzero(y) + 1)).mean()
    assert ap >= y.mean() + 0.05
    assert out.risco.between(0, 1).all()
