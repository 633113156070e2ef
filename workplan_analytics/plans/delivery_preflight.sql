-- Delivery profile with missing parent plan keys.
SELECT CAST(count(*) AS BIGINT) AS total_registros,
       CAST(sum(CASE WHEN plano_entrega_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_plano_pai,
       CAST(sum(CASE WHEN deleted_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ativos,
       CAST(sum(CASE WHEN deleted_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS excluidos,
       CAST(sum(CASE WHEN progresso_esperado IS NULL OR progresso_esperado = 0 THEN 1 ELSE 0 END) AS BIGINT) AS sem_meta_valida,
       CAST(sum(CASE WHEN progresso_realizado IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sem_realizacao,
       CAST(sum(CASE WHEN nullif(trim(descricao, ' '), '') IS NULL AND nullif(trim(descricao_entrega, ' '), '') IS NULL
                THEN 1 ELSE 0 END) AS BIGINT) AS sem_nome
FROM planos_entregas_entregas
