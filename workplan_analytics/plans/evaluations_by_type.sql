-- Evaluations per type name with live and deleted counts.
SELECT ta.nome AS tipo_avaliacao, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE a.deleted_at IS NULL) AS BIGINT) AS ativos,
       CAST(count(*) FILTER (WHERE a.deleted_at IS NOT NULL) AS BIGINT) AS excluidos
FROM (SELECT DISTINCT id, tipo_avaliacao_id, deleted_at FROM avaliacoes) a
JOIN tipos_avaliacoes ta ON ta.id = a.tipo_avaliacao_id GROUP BY ta.nome
