-- Profile of all work plans.
SELECT CAST(count(*) AS BIGINT) AS total_planos,
       CAST(sum(CASE WHEN deleted_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ativos,
       CAST(sum(CASE WHEN deleted_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS excluidos,
       CAST(sum(CASE WHEN usuario_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_servidor,
       CAST(sum(CASE WHEN unidade_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_unidade,
       CAST(sum(CASE WHEN data_inicio IS NULL OR data_fim IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_vigencia
FROM planos_trabalhos
