SELECT DISTINCT * FROM diretorio_municipio
