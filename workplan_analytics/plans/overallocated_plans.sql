-- Work plans of 2025 whose links' effort adds up to more than 100.
WITH pl AS (
    SELECT id, usuario_id, unidade_id FROM planos_trabalhos
    WHERE deleted_at IS NULL AND CAST(data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(data_fim AS DATE) >= DATE '2025-01-01'
), l AS (
    SELECT DISTINCT id, plano_trabalho_id, plano_entrega_entrega_id, forca_trabalho FROM planos_trabalhos_entregas
    WHERE plano_entrega_entrega_id IS NOT NULL
), g AS (
    SELECT pl.id, pl.usuario_id, pl.unidade_id, count(*) AS nv, count(DISTINCT l.plano_entrega_entrega_id) AS ne,
           CAST(sum(coalesce(l.forca_trabalho, 0)) AS DECIMAL(20, 2)) AS total
    FROM pl JOIN l ON l.plano_trabalho_id = pl.id GROUP BY 1, 2, 3
)
SELECT g.id AS plano_trabalho_id, g.usuario_id, coalesce(un.sigla, 'N.I.') AS unidade_sigla,
       CAST(nv AS BIGINT) AS qtd_vinculos, CAST(ne AS BIGINT) AS qtd_entregas, total AS total_forca_trabalho
FROM g LEFT JOIN unidades un ON un.id = g.unidade_id WHERE total > 100
