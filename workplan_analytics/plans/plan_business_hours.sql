-- Business days of each live 2025 plan clipped to the period (range join on a day calendar).
SELECT plano_id AS plano_trabalho_id, unidade_id, usuario_id, CAST(dias AS BIGINT) AS dias_uteis,
       CAST(dias * 8 AS BIGINT) AS horas_planejadas
FROM (SELECT pl.id AS plano_id, pl.unidade_id, pl.usuario_id, count(*) AS dias
    FROM (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl
    JOIN (SELECT CAST(d AS DATE) AS dia FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)) cal
      ON cal.dia BETWEEN CAST(pl.data_inicio AS DATE) AND CAST(pl.data_fim AS DATE)
    WHERE isodow(cal.dia) <= 5
      AND strftime(cal.dia, '%m-%d') NOT IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '11-20', '12-25')
    GROUP BY pl.id, pl.unidade_id, pl.usuario_id) h
