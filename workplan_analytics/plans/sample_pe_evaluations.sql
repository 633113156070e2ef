-- The 20 smallest live evaluation ids with a plano_entrega_id.
SELECT a.id, ta.nome AS tipo_avaliacao, tan.nota AS valor_nota, tan.descricao AS descricao_nota, a.created_at
FROM (SELECT DISTINCT id, tipo_avaliacao_id, tipo_avaliacao_nota_id, created_at FROM avaliacoes
      WHERE deleted_at IS NULL AND plano_entrega_id IS NOT NULL) a
JOIN tipos_avaliacoes ta ON ta.id = a.tipo_avaliacao_id
JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id
ORDER BY a.id LIMIT 20
