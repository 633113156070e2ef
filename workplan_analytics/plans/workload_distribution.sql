-- Distinct deliveries per employee within each acronym against the acronym mean.
WITH l AS (SELECT coalesce(un.sigla, 'N.I.') AS sg, coalesce(un.nome, 'N.I.') AS nm, pl.usuario_id,
           pte.plano_entrega_entrega_id AS e
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl
    JOIN planos_trabalhos_entregas pte ON pte.plano_trabalho_id = pl.id
    LEFT JOIN unidades un ON un.id = pl.unidade_id
    WHERE pl.usuario_id IS NOT NULL AND pte.plano_entrega_entrega_id IS NOT NULL),
e AS (SELECT sg, usuario_id, min(nm) AS unidade_nome, count(DISTINCT e) AS q FROM l GROUP BY sg, usuario_id),
m AS (SELECT sg, CAST((200 * CAST(s AS HUGEINT) + n) // (2 * CAST(n AS HUGEINT)) AS DOUBLE) / 100 AS media FROM (SELECT sg, sum(q) AS s, count(*) AS n FROM e GROUP BY sg) x)
SELECT e.sg AS unidade_sigla, e.unidade_nome, e.usuario_id AS id_servidor, coalesce(us.nome, 'N.I.') AS nome_servidor,
       CAST(q AS BIGINT) AS qtd_entregas_por_servidor, media AS media_entregas_por_servidor_unidade,
       CASE WHEN q > media THEN 'Acima da media' WHEN q < media THEN 'Abaixo da media' ELSE 'Na media' END
         AS posicao_relativa_media
FROM e JOIN m USING (sg) LEFT JOIN usuarios us ON us.id = e.usuario_id
