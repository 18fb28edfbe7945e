SELECT 'uf' AS fonte, (SELECT count(*) FROM uf) AS linhas, true AS particionada, false AS ignorada
UNION ALL SELECT 'municipio', (SELECT count(*) FROM municipio), true, false
UNION ALL SELECT 'meta_alfabetizacao_municipio', (SELECT count(*) FROM meta_alfabetizacao_municipio), true, false
UNION ALL SELECT 'meta_alfabetizacao_uf', (SELECT count(*) FROM meta_alfabetizacao_uf), true, false
UNION ALL SELECT 'meta_alfabetizacao_brasil', (SELECT count(*) FROM meta_alfabetizacao_brasil), true, false
UNION ALL SELECT 'alunos', (SELECT count(*) FROM alunos), true, false
UNION ALL SELECT 'diretorio_municipio', (SELECT count(*) FROM diretorio_municipio), false, false
