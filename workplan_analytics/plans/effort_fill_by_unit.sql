-- Share of links of live plans with positive effort, per acronym.
SELECT coalesce(un.sigla, 'N.I.') AS unidade_sigla, CAST(count(*) AS BIGINT) AS total_vinculos,
       CAST(count(*) FILTER (WHERE l.forca_trabalho > 0) AS BIGINT) AS com_forca_trabalho,
       CAST((2000 * CAST(count(*) FILTER (WHERE l.forca_trabalho > 0) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 10 AS perc_preenchido
FROM planos_trabalhos pt
JOIN (SELECT DISTINCT id, plano_trabalho_id, plano_entrega_entrega_id, forca_trabalho FROM planos_trabalhos_entregas
      WHERE plano_entrega_entrega_id IS NOT NULL) l ON l.plano_trabalho_id = pt.id
LEFT JOIN unidades un ON un.id = pt.unidade_id
WHERE pt.deleted_at IS NULL GROUP BY 1
