-- Hours allocated per (plan unit acronym, name, delivery), 2025 cycle.
WITH a AS (SELECT h.plano_id, h.unidade_id, h.usuario_id, l.plano_entrega_entrega_id AS e,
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
g AS (
    SELECT coalesce(un.sigla, 'N.I.') AS unidade_sigla, coalesce(un.nome, 'N.I.') AS unidade_nome, a.e, sum(aloc) AS s
    FROM a LEFT JOIN unidades un ON un.id = a.unidade_id GROUP BY 1, 2, 3
)
SELECT g.unidade_sigla, g.unidade_nome, g.e AS id_entrega,
       CASE WHEN pee.id IS NULL THEN 'N.I.' ELSE coalesce(nullif(trim(pee.descricao, ' '), ''), nullif(trim(pee.descricao_entrega, ' '), ''), 'N.I.') END AS nome_entrega,
       pee.plano_entrega_id AS id_plano_entrega, CAST(pe.data_inicio AS DATE) AS inicio_vigencia_plano_entrega,
       CAST(pe.data_fim AS DATE) AS fim_vigencia_plano_entrega,
       CAST((2 * s + 100) // 200 AS DOUBLE) / 100 AS total_horas_planejadas_entrega
FROM g LEFT JOIN planos_entregas_entregas pee ON pee.id = g.e
LEFT JOIN planos_entregas pe ON pe.id = pee.plano_entrega_id
