-- Wide yearly targets to one row per non-NULL target cell, network label decoded.
SELECT ano AS ano_referencia, id_municipio, 
       CASE lower(regexp_replace(rede, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
            WHEN 'federal' THEN '1' WHEN 'estadual' THEN '2' WHEN 'municipal' THEN '3' WHEN 'privada' THEN '4'
            ELSE rede END AS rede,
       taxa_alfabetizacao, nivel_alfabetizacao, percentual_participacao,
       CAST(replace(ano_meta_col, 'meta_alfabetizacao_', '') AS BIGINT) AS ano_meta,
       CAST(meta_valor AS DOUBLE) AS meta_alfabetizacao
FROM (
    UNPIVOT meta_alfabetizacao_municipio
    ON meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027,
       meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
    INTO NAME ano_meta_col VALUE meta_valor
)
