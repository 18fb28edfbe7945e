SELECT ano, id_municipio, serie, rede, taxa_alfabetizacao, media_portugues,
       proporcao_aluno_nivel_0, proporcao_aluno_nivel_1, proporcao_aluno_nivel_2, proporcao_aluno_nivel_3,
       proporcao_aluno_nivel_4, proporcao_aluno_nivel_5, proporcao_aluno_nivel_6, proporcao_aluno_nivel_7,
       proporcao_aluno_nivel_8
FROM municipio
