-- Distinct employees per (acronym, regime) and share within the acronym.
WITH p AS (
    SELECT coalesce(un.sigla, 'N.I.') AS unidade_sigla, coalesce(un.nome, 'N.I.') AS unidade_nome,
           coalesce(tm.nome, 'N.I.') AS modalidade, pl.usuario_id
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl LEFT JOIN tipos_modalidades tm ON pl.tipo_modalidade_id = tm.id
    LEFT JOIN unidades un ON pl.unidade_id = un.id
    WHERE pl.usuario_id IS NOT NULL
), c AS (
    SELECT unidade_sigla, modalidade, min(unidade_nome) AS unidade_nome, count(DISTINCT usuario_id) AS n
    FROM p GROUP BY unidade_sigla, modalidade
), t AS (SELECT unidade_sigla, sum(n) AS tot FROM c GROUP BY unidade_sigla)
SELECT c.unidade_sigla, unidade_nome, modalidade, CAST(n AS BIGINT) AS total_servidores,
       CAST((20000 * CAST(n AS HUGEINT) + tot) // (2 * CAST(tot AS HUGEINT)) AS DOUBLE) / 100 AS proporcao_na_unidade_perc
FROM c JOIN t USING (unidade_sigla)
