-- requires: unpivot_municipal_targets
SELECT id_municipio, rede, ano_referencia, ano_meta, meta_alfabetizacao
FROM (
    SELECT *, row_number() OVER (PARTITION BY id_municipio, rede, ano_meta
                                 ORDER BY ano_referencia DESC, meta_alfabetizacao DESC) AS rn
    FROM unpivot_municipal_targets
) WHERE rn = 1
