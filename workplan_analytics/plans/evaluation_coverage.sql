-- Closed work-plan cycles and delivery plans of 2025 with and without an evaluation.
WITH fechados AS (
    SELECT 'PT' AS dimensao, p.unidade_id, c.data_fim,
           (SELECT count(*) FROM avaliacoes a WHERE a.deleted_at IS NULL AND a.plano_trabalho_consolidacao_id = c.id) AS n,
           (SELECT min(a.created_at) FROM avaliacoes a WHERE a.deleted_at IS NULL AND a.plano_trabalho_consolidacao_id = c.id) AS primeira
    FROM planos_trabalhos_consolidacoes c JOIN planos_trabalhos p ON p.id = c.plano_trabalho_id
    WHERE c.deleted_at IS NULL AND p.deleted_at IS NULL
    UNION ALL
    SELECT 'PE', e.unidade_id, e.data_fim,
           (SELECT count(*) FROM avaliacoes a WHERE a.deleted_at IS NULL AND a.plano_entrega_id = e.id),
           (SELECT min(a.created_at) FROM avaliacoes a WHERE a.deleted_at IS NULL AND a.plano_entrega_id = e.id)
    FROM planos_entregas e WHERE e.deleted_at IS NULL
)
SELECT coalesce(u.sigla, 'N.I.') AS unidade_sigla, dimensao, count(*) AS encerrados, count(*) FILTER (n > 0) AS avaliados,
       round(100 * (count(*) FILTER (n > 0))::DECIMAL(18, 0) / count(*), 2)::DOUBLE AS perc_avaliado,
       quantile_cont(date_diff('day', data_fim::DATE, primeira::DATE), 0.5) AS mediana_dias
FROM fechados LEFT JOIN unidades u ON u.id = fechados.unidade_id
WHERE data_fim::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL
