-- Plan-delivery pairs recorded more than once.
WITH ids AS (
    SELECT plano_trabalho_id, plano_entrega_entrega_id, id, count(*) AS n, any_value(forca_trabalho) AS f
    FROM planos_trabalhos_entregas
    WHERE plano_trabalho_id IS NOT NULL AND plano_entrega_entrega_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT plano_trabalho_id, plano_entrega_entrega_id, CAST(sum(n) AS BIGINT) AS qtd_linhas, CAST(count(*) AS BIGINT) AS qtd_ids,
       CAST(sum(coalesce(f, 0)) AS DECIMAL(20, 2)) AS soma_forca_trabalho
FROM ids GROUP BY 1, 2 HAVING sum(n) > 1
