-- Live work plans per start year.
SELECT CAST(year(data_inicio) AS INTEGER) AS ano_inicio, CAST(count(*) AS BIGINT) AS total_planos_ativos
FROM planos_trabalhos WHERE deleted_at IS NULL AND data_inicio IS NOT NULL GROUP BY 1
