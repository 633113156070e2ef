-- Live evaluations per type and raw stored grade.
SELECT ta.nome AS tipo_avaliacao, tan.nota AS valor_nota, tan.descricao AS descricao_nota,
       CAST(count(*) AS BIGINT) AS total_avaliacoes
FROM (SELECT DISTINCT id, tipo_avaliacao_id, tipo_avaliacao_nota_id FROM avaliacoes WHERE deleted_at IS NULL) a
JOIN tipos_avaliacoes ta ON ta.id = a.tipo_avaliacao_id
JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id
GROUP BY 1, 2, 3
