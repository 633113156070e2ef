-- Deliveries due in 2025 with signed attainment rate and status.
WITH d AS (
    SELECT un.sigla AS unidade_sigla, pee.id AS id_entrega, coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), ''), 'N.I.') AS nome_entrega,
           coalesce(nullif(trim(pee.descricao_entrega, ' '), ''), 'N.I.') AS descricao_entrega,
           pee.progresso_esperado AS meta_planejada, pee.progresso_realizado AS meta_executada,
           CAST(round(coalesce(pee.progresso_realizado, 0) * 100) AS HUGEINT) * 100 AS a,
           CAST(round(pee.progresso_esperado * 100) AS HUGEINT) AS b
    FROM planos_entregas_entregas pee
    JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
    JOIN unidades un ON pe.unidade_id = un.id
    WHERE pe.deleted_at IS NULL AND pee.deleted_at IS NULL AND pee.progresso_esperado > 0
      AND CAST(pee.data_fim AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), r AS (
    SELECT *, CAST(sign(a) * ((2 * abs(a) * 100 + b) // (2 * b)) AS DOUBLE) / 100 AS taxa FROM d
)
SELECT unidade_sigla, id_entrega, nome_entrega, descricao_entrega, meta_planejada, meta_executada,
       taxa AS taxa_atingimento_perc,
       CASE WHEN taxa > 100 THEN 'Superexecutada' WHEN taxa = 100 THEN 'Concluida'
            WHEN taxa >= 70 THEN 'Parcialmente cumprida' WHEN taxa > 0 THEN 'Em andamento'
            ELSE 'Nao executada' END AS status_entrega
FROM r
