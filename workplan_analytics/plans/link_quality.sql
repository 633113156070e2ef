-- Profile of links, one per id.
SELECT CAST(count(*) AS BIGINT) AS total_vinculos,
       CAST(sum(CASE WHEN plano_entrega_entrega_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_id_entrega,
       CAST(sum(CASE WHEN forca_trabalho IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS forca_trabalho_nula,
       CAST(sum(CASE WHEN forca_trabalho = 0 THEN 1 ELSE 0 END) AS BIGINT) AS forca_trabalho_zero,
       CAST(sum(CASE WHEN forca_trabalho > 100 THEN 1 ELSE 0 END) AS BIGINT) AS forca_trabalho_acima_100
FROM (SELECT DISTINCT id, plano_entrega_entrega_id, forca_trabalho FROM planos_trabalhos_entregas) l
