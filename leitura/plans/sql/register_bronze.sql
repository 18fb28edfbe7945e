SELECT 'uf' AS tabela, (SELECT count(*) FROM uf) AS linhas, (SELECT count(DISTINCT ano) FROM uf) AS particoes
UNION ALL SELECT 'municipio', (SELECT count(*) FROM municipio), (SELECT count(DISTINCT ano) FROM municipio)
UNION ALL SELECT 'meta_alfabetizacao_municipio', (SELECT count(*) FROM meta_alfabetizacao_municipio), (SELECT count(DISTINCT ano) FROM meta_alfabetizacao_municipio)
UNION ALL SELECT 'meta_alfabetizacao_uf', (SELECT count(*) FROM meta_alfabetizacao_uf), (SELECT count(DISTINCT ano) FROM meta_alfabetizacao_uf)
UNION ALL SELECT 'meta_alfabetizacao_brasil', (SELECT count(*) FROM meta_alfabetizacao_brasil), (SELECT count(DISTINCT ano) FROM meta_alfabetizacao_brasil)
UNION ALL SELECT 'alunos', (SELECT count(*) FROM alunos), (SELECT count(DISTINCT ano) FROM alunos)
UNION ALL SELECT 'diretorio_municipio', (SELECT count(*) FROM diretorio_municipio), 0
