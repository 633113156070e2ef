-- Distinct employees per regime name and share of the sum of counts, 2025 cycle.
WITH p AS (
    SELECT DISTINCT coalesce(tm.nome, 'N.I.') AS modalidade, pl.usuario_id
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl LEFT JOIN tipos_modalidades tm ON pl.tipo_modalidade_id = tm.id
    WHERE pl.usuario_id IS NOT NULL
), c AS (SELECT modalidade, count(*) AS n FROM p GROUP BY modalidade)
SELECT modalidade, CAST(n AS BIGINT) AS total_servidores, CAST((20000 * CAST(n AS HUGEINT) + t) // (2 * CAST(t AS HUGEINT)) AS DOUBLE) / 100 AS proporcao_perc
FROM c, (SELECT sum(n) AS t FROM c) tot
