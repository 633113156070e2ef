-- Live work plans carrying a regime per acronym, flagged under 80% and 50%.
WITH g AS (
    SELECT coalesce(un.sigla, 'N.I.') AS unidade_sigla, count(*) AS n, count(pt.tipo_modalidade_id) AS c
    FROM planos_trabalhos pt LEFT JOIN unidades un ON un.id = pt.unidade_id
    WHERE pt.deleted_at IS NULL GROUP BY 1
), r AS (SELECT *, CAST((2000 * CAST(c AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 10 AS p FROM g)
SELECT unidade_sigla, CAST(n AS BIGINT) AS total_planos, CAST(c AS BIGINT) AS com_modalidade, p AS perc_preenchido,
       p < 80 AS abaixo_80, p < 50 AS abaixo_50
FROM r
