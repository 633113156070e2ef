-- Mean attainment ratio per owner acronym; each ratio fixed at 12 decimals.
WITH d AS (
    SELECT un.sigla AS unidade_sigla, un.nome AS unidade_nome,
           (2 * abs(CAST(round(coalesce(pee.progresso_realizado, 0) * 100) AS HUGEINT)) * 1000000000000
              + abs(CAST(round(pee.progresso_esperado * 100) AS HUGEINT)))
             // (2 * abs(CAST(round(pee.progresso_esperado * 100) AS HUGEINT))) AS r
    FROM planos_entregas_entregas pee
    JOIN planos_entregas pe ON pee.plano_entrega_id = pe.id
    JOIN unidades un ON pe.unidade_id = un.id
    WHERE pe.deleted_at IS NULL AND pee.deleted_at IS NULL AND pee.progresso_esperado > 0 AND CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01'
), g AS (
    SELECT unidade_sigla, min(unidade_nome) AS unidade_nome, count(*) AS n, sum(r) AS s FROM d GROUP BY unidade_sigla
), r AS (
    SELECT *, CAST((2 * 10000 * CAST(s AS HUGEINT) + n * 1000000000000) // (2 * n * 1000000000000) AS DOUBLE) / 100 AS score FROM g
)
SELECT unidade_sigla, unidade_nome, CAST(n AS BIGINT) AS total_no_ciclo, score AS score_atingimento_perc,
       CASE WHEN score >= 90 THEN 'A - Alto desempenho' WHEN score >= 70 THEN 'B - Bom desempenho' WHEN score >= 50 THEN 'C - Desempenho intermediario' ELSE 'D - Baixo desempenho' END AS grupo_performance
FROM r
