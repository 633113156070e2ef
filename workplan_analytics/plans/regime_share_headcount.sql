-- Share of the cycle's distinct employees with a plan in each regime, 2025 cycle.
WITH p AS (
    SELECT DISTINCT coalesce(tm.nome, 'N.I.') AS modalidade, pt.usuario_id
    FROM planos_trabalhos pt LEFT JOIN tipos_modalidades tm ON tm.id = pt.tipo_modalidade_id
    WHERE pt.deleted_at IS NULL AND pt.usuario_id IS NOT NULL
      AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01'
), t AS (SELECT count(DISTINCT usuario_id) AS n FROM p)
SELECT modalidade, CAST(count(*) AS BIGINT) AS total_servidores,
       CAST((20000 * CAST(count(*) AS HUGEINT) + t.n) // (2 * t.n) AS DOUBLE) / 100 AS proporcao_perc
FROM p, t GROUP BY modalidade, t.n
