-- Deliveries due in 2025 as over, on or under target, compared exactly.
SELECT un.sigla AS unidade_sigla, pee.id AS id_entrega, coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), ''), 'N.I.') AS nome_entrega,
       pee.progresso_esperado AS meta_planejada, pee.progresso_realizado AS meta_executada,
       CASE WHEN coalesce(pee.progresso_realizado, 0) > pee.progresso_esperado THEN 'Superexecutada'
            WHEN coalesce(pee.progresso_realizado, 0) = pee.progresso_esperado THEN 'No alvo'
            ELSE 'Subexecutada' END AS status_meta
FROM planos_entregas_entregas pee
JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
JOIN unidades un ON pe.unidade_id = un.id
WHERE pe.deleted_at IS NULL AND pee.deleted_at IS NULL AND pee.progresso_esperado > 0
  AND CAST(pee.data_fim AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
