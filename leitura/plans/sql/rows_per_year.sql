SELECT ano, count(*) AS linhas FROM municipio GROUP BY ano ORDER BY ano ASC NULLS LAST
