-- Live work plans with and without a regime.
SELECT CAST(count(*) AS BIGINT) AS total_planos,
       CAST(sum(CASE WHEN tipo_modalidade_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_modalidade,
       CAST(sum(CASE WHEN tipo_modalidade_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS com_modalidade,
       CASE WHEN count(*) > 0 THEN CAST((2000 * CAST(count(tipo_modalidade_id) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 10 END AS perc_preenchido
FROM planos_trabalhos WHERE deleted_at IS NULL
