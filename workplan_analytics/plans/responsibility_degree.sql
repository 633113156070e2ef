-- Deliveries per acronym by number of distinct responsible employees.
WITH l AS (SELECT coalesce(un.sigla, 'N.I.') AS sg, coalesce(un.nome, 'N.I.') AS nm, pl.usuario_id,
           pte.plano_entrega_entrega_id AS e
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl
    JOIN planos_trabalhos_entregas pte ON pte.plano_trabalho_id = pl.id
    LEFT JOIN unidades un ON un.id = pl.unidade_id
    WHERE pl.usuario_id IS NOT NULL AND pte.plano_entrega_entrega_id IS NOT NULL),
d AS (SELECT sg, e, count(DISTINCT usuario_id) AS k FROM l GROUP BY sg, e),
b AS (SELECT sg, CASE WHEN k = 1 THEN '1 servidor' WHEN k = 2 THEN '2 servidores' WHEN k = 3 THEN '3 servidores'
                      ELSE '4+ servidores' END AS faixa FROM d),
nm AS (SELECT sg, min(nm) AS unidade_nome FROM l GROUP BY sg)
SELECT b.sg AS unidade_sigla, nm.unidade_nome, faixa AS tamanho_grupo_responsavel,
       CAST(count(*) AS BIGINT) AS total_entregas_na_categoria
FROM b JOIN nm USING (sg) GROUP BY b.sg, nm.unidade_nome, faixa
