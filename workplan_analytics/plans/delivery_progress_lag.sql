WITH registro AS (
    SELECT DISTINCT id, plano_entrega_entrega_id AS entrega,
           CAST(ceil(date_diff('microsecond', data_progresso, created_at) / 86400000000.0) AS BIGINT) AS dias
    FROM planos_entregas_entregas_progressos
    WHERE deleted_at IS NULL AND data_progresso IS NOT NULL AND created_at IS NOT NULL
), com_unidade AS (
    SELECT r.id, r.dias, pe.unidade_id
    FROM registro r
    LEFT JOIN planos_entregas_entregas e ON e.id = r.entrega
    LEFT JOIN planos_entregas pe ON pe.id = e.plano_entrega_id
), grupo AS (
    SELECT 'geral' AS nivel, CAST(NULL AS BIGINT) AS unidade_id, dias FROM com_unidade
    UNION ALL
    SELECT 'unidade', unidade_id, dias FROM com_unidade
)
SELECT nivel, unidade_id, count(*) AS registros,
       quantile_disc(dias, 0.5) AS p50_dias, quantile_disc(dias, 0.95) AS p95_dias, quantile_disc(dias, 0.99) AS p99_dias,
       max(dias) AS max_dias
FROM grupo
GROUP BY nivel, unidade_id
