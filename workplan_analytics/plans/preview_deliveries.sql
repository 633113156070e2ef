-- The 200 smallest delivery ids with texts and derived name.
SELECT id, descricao, descricao_entrega, coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), '')) AS nome_entrega
FROM planos_entregas_entregas pee ORDER BY id LIMIT 200
