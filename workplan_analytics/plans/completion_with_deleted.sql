-- Completion per owner acronym in audit mode: deleted plans and deliveries count, 2025 cycle.
WITH base AS (
    SELECT un.sigla AS unidade_sigla, un.nome AS unidade_nome, pee.progresso_esperado AS meta,
           pee.progresso_realizado AS feito, pee.data_fim AS prazo
    FROM planos_entregas_entregas pee
    JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
    JOIN unidades un ON pe.unidade_id = un.id
    WHERE CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01'
), agg AS (
    SELECT unidade_sigla,
           min(CASE WHEN meta > 0 THEN unidade_nome END) AS unidade_nome,
           count(*) AS cad,
           count(*) FILTER (WHERE meta > 0) AS valid,
           count(*) FILTER (WHERE meta > 0 AND CAST(prazo AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS due,
           count(*) FILTER (WHERE meta > 0 AND coalesce(feito, 0) >= meta) AS done
    FROM base GROUP BY unidade_sigla
), r AS (
    SELECT *, CAST((20000 * CAST(done AS HUGEINT) + valid) // (2 * CAST(valid AS HUGEINT)) AS DOUBLE) / 100 AS taxa, CAST((2000 * CAST(due AS HUGEINT) + valid) // (2 * CAST(valid AS HUGEINT)) AS DOUBLE) / 10 AS vence FROM agg WHERE valid > 0
)
SELECT unidade_sigla, unidade_nome,
       CAST(CASE WHEN unidade_sigla IS NOT NULL THEN cad END AS BIGINT) AS total_cadastradas,
       CAST(valid AS BIGINT) AS total_no_ciclo, CAST(due AS BIGINT) AS total_vence_no_periodo,
       vence AS proporcao_vence_no_periodo_perc, CAST(done AS BIGINT) AS total_concluidas,
       taxa AS taxa_cumprimento_perc, CASE WHEN taxa >= 90 THEN 'A - Alto desempenho' WHEN taxa >= 70 THEN 'B - Bom desempenho' WHEN taxa >= 50 THEN 'C - Desempenho intermediario' ELSE 'D - Baixo desempenho' END AS grupo_performance
FROM r
