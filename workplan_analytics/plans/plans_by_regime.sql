-- Live work plans per regime name.
SELECT coalesce(tm.nome, 'N.I.') AS modalidade, CAST(count(*) AS BIGINT) AS total_planos
FROM planos_trabalhos pt LEFT JOIN tipos_modalidades tm ON pt.tipo_modalidade_id = tm.id
WHERE pt.deleted_at IS NULL GROUP BY 1
