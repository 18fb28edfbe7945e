SELECT rede AS rede_original,
       CASE lower(regexp_replace(rede, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
            WHEN 'federal' THEN '1' WHEN 'estadual' THEN '2' WHEN 'municipal' THEN '3' WHEN 'privada' THEN '4'
            ELSE rede END AS rede
FROM (SELECT rede FROM meta_alfabetizacao_municipio UNION SELECT rede FROM meta_alfabetizacao_uf
      UNION SELECT rede FROM meta_alfabetizacao_brasil)
WHERE rede IS NOT NULL
