-- Every delivery with its executing unit and record status.
SELECT pee.id, un.sigla AS unidade_sigla, un.nome AS unidade_nome, coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), '')) AS nome_entrega,
       CASE WHEN pee.deleted_at IS NULL THEN 'ATIVO' ELSE 'EXCLUIDO' END AS status_registro
FROM planos_entregas_entregas pee LEFT JOIN unidades un ON un.id = pee.unidade_id
