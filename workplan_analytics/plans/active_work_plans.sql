-- Distinct live work-plan ids.
SELECT CAST(count(DISTINCT id) AS BIGINT) AS total_planos_ativos FROM planos_trabalhos WHERE deleted_at IS NULL
