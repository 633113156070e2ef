-- Distinct live unit ids.
SELECT CAST(count(DISTINCT id) AS BIGINT) AS total_unidades FROM unidades WHERE deleted_at IS NULL
