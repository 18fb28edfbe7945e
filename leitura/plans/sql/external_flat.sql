SELECT * FROM diretorio_municipio
