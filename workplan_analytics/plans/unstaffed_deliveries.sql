-- Live deliveries of 2025 delivery plans that no live 2025 work plan links to.
SELECT pee.id AS id_entrega, un.sigla AS unidade_sigla, coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), ''), 'N.I.') AS nome_entrega,
       coalesce(pee.progresso_esperado > 0, false) AS valida
FROM planos_entregas_entregas pee
JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
JOIN unidades un ON pe.unidade_id = un.id
WHERE pe.deleted_at IS NULL AND pee.deleted_at IS NULL AND CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01'
  AND NOT EXISTS (
    SELECT 1 FROM planos_trabalhos_entregas pte JOIN planos_trabalhos pt ON pt.id = pte.plano_trabalho_id
    WHERE pte.plano_entrega_entrega_id = pee.id AND pt.deleted_at IS NULL
      AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01')
