-- Trees of deliveries by recursion, up to 100 steps.
WITH RECURSIVE a AS (SELECT h.plano_id, h.unidade_id, h.usuario_id, l.plano_entrega_entrega_id AS e,
           CAST(h.dias * 8 AS HUGEINT) * CAST(round(coalesce(l.forca_trabalho, 0) * 100) AS HUGEINT) AS aloc
    FROM (SELECT pl.id AS plano_id, pl.unidade_id, pl.usuario_id, count(*) AS dias
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl
    JOIN (SELECT CAST(d AS DATE) AS dia FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)) cal
      ON cal.dia BETWEEN CAST(pl.data_inicio AS DATE) AND CAST(pl.data_fim AS DATE)
    WHERE isodow(cal.dia) <= 5
      AND strftime(cal.dia, '%m-%d') NOT IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '11-20', '12-25')
    GROUP BY pl.id, pl.unidade_id, pl.usuario_id) h
    JOIN (SELECT DISTINCT id, plano_trabalho_id, plano_entrega_entrega_id, forca_trabalho
          FROM planos_trabalhos_entregas WHERE plano_entrega_entrega_id IS NOT NULL) l
      ON l.plano_trabalho_id = h.plano_id),
links AS (SELECT d.id, p.id AS parent FROM planos_entregas_entregas d LEFT JOIN planos_entregas_entregas p ON p.id = d.entrega_pai_id),
up AS (SELECT id, id AS at, 0 AS steps FROM links
       UNION ALL SELECT up.id, links.parent, steps + 1 FROM up JOIN links ON links.id = up.at WHERE links.parent IS NOT NULL AND steps < 100),
tree AS (SELECT up.* FROM up JOIN links ON links.id = up.at WHERE links.parent IS NULL),
h AS (SELECT e, sum(aloc) AS s FROM a GROUP BY e),
d AS (SELECT pee.*, pee.deleted_at IS NULL AND progresso_esperado > 0 AND EXISTS (
          FROM planos_entregas pe JOIN unidades un ON un.id = pe.unidade_id WHERE pe.id = pee.plano_entrega_id AND pe.deleted_at IS NULL
          AND CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01') AS valid
      FROM planos_entregas_entregas pee)
SELECT tree.at AS id_entrega, CAST(max(steps) AS BIGINT) AS niveis, count(*) AS entregas, count(DISTINCT d.unidade_id) AS unidades,
       count(*) FILTER (valid) AS entregas_validas,
       count(*) FILTER (valid AND coalesce(progresso_realizado, 0) >= progresso_esperado) AS entregas_concluidas,
       CAST((2 * coalesce(sum(h.s), 0) + 100) // 200 AS DOUBLE) / 100 AS horas_planejadas
FROM tree JOIN d ON d.id = tree.id LEFT JOIN h ON h.e = tree.id GROUP BY tree.at HAVING max(steps) > 0
