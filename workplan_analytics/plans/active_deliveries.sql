-- Distinct live delivery ids.
SELECT CAST(count(DISTINCT id) AS BIGINT) AS total_entregas_ativas FROM planos_entregas_entregas WHERE deleted_at IS NULL
