-- Sum of actuals over sum of targets per owner acronym, 2025 cycle.
WITH g AS (
    SELECT un.sigla AS unidade_sigla, min(un.nome) AS unidade_nome, count(*) AS n,
           sum(CAST(round(coalesce(pee.progresso_realizado, 0) * 100) AS HUGEINT)) AS a,
           sum(CAST(round(pee.progresso_esperado * 100) AS HUGEINT)) AS b
    FROM planos_entregas_entregas pee
    JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
    JOIN unidades un ON pe.unidade_id = un.id
    WHERE pe.deleted_at IS NULL AND pee.deleted_at IS NULL AND pee.progresso_esperado > 0 AND CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01'
    GROUP BY un.sigla
), r AS (SELECT *, CAST(sign(a) * ((2 * abs(a) * 10000 + b) // (2 * b)) AS DOUBLE) / 100 AS s FROM g)
SELECT unidade_sigla, unidade_nome, CAST(n AS BIGINT) AS total_no_ciclo, s AS score_ponderado_perc,
       CASE WHEN s >= 90 THEN 'A - Alto desempenho' WHEN s >= 70 THEN 'B - Bom desempenho'
            WHEN s >= 50 THEN 'C - Desempenho intermediario' ELSE 'D - Baixo desempenho' END AS grupo_performance
FROM r
