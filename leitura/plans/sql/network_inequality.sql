-- requires: best_row_per_key, clean_students
WITH g AS (
    SELECT c.ano, r.nome_regiao, c.rede,
           sum(CASE WHEN registro_valido THEN peso_aluno ELSE 0.0 END) AS peso_total,
           sum(CASE WHEN registro_valido AND alfabetizado_calculado THEN peso_aluno ELSE 0.0 END) AS peso_alfabetizados
    FROM clean_students c
    LEFT JOIN (SELECT id_municipio, min(nome_regiao) AS nome_regiao FROM diretorio_municipio GROUP BY id_municipio) r
      ON c.id_municipio = r.id_municipio
    GROUP BY c.ano, r.nome_regiao, c.rede
), w AS (
    SELECT *, sum(peso_total) OVER (PARTITION BY ano, nome_regiao) AS reg_total,
              sum(peso_alfabetizados) OVER (PARTITION BY ano, nome_regiao) AS reg_success
    FROM g
), r AS (
    SELECT ano, nome_regiao, rede, peso_total,
           round((100.0 * (peso_alfabetizados / nullif(peso_total, 0))) * 100.0) / 100.0 + 0.0 AS indicador_alfabetizacao,
           round((100.0 * (peso_total / nullif(reg_total, 0))) * 100.0) / 100.0 + 0.0 AS participacao_peso,
           round((100.0 * (reg_success / nullif(reg_total, 0))) * 100.0) / 100.0 + 0.0 AS indicador_regiao
    FROM w
)
SELECT *, round((indicador_alfabetizacao - indicador_regiao) * 100.0) / 100.0 + 0.0 AS diferenca_regiao FROM r
