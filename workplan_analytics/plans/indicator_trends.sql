-- Shares per acronym and half-year, each half-year computed on its own.
WITH ev AS (
    SELECT a.*, pt.unidade_id, pt.usuario_id, pt.tipo_modalidade_id, CAST(pt.data_inicio AS DATE) AS de, CAST(pt.data_fim AS DATE) AS ate,
           CASE trim(CASE WHEN ltrim(tan.nota) LIKE '"%' AND json_valid(tan.nota) THEN json_extract_string(tan.nota, '$') ELSE tan.nota END, ' ')
             WHEN 'Não executado' THEN 1 WHEN 'Inadequado' THEN 2 WHEN 'Adequado' THEN 3 WHEN 'Alto desempenho' THEN 4
             WHEN 'Excepcional' THEN 5 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS nota
    FROM (SELECT DISTINCT id, plano_trabalho_consolidacao_id, tipo_avaliacao_nota_id, tipo_avaliacao_id, avaliador_id
          FROM avaliacoes WHERE deleted_at IS NULL) a
    JOIN planos_trabalhos_consolidacoes c ON c.id = a.plano_trabalho_consolidacao_id
    JOIN planos_trabalhos pt ON pt.id = c.plano_trabalho_id AND pt.deleted_at IS NULL
    JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id),
c AS (SELECT CAST(d AS DATE) AS s, CAST(d + INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE) AS e
      FROM generate_series(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 6 MONTH) g(d)),
pl AS (SELECT c.s, coalesce(un.sigla, 'N.I.') AS sg, pt.id, pt.usuario_id AS u, coalesce(tm.nome, 'N.I.') AS regime
       FROM c JOIN planos_trabalhos pt ON CAST(pt.data_inicio AS DATE) <= c.e AND CAST(pt.data_fim AS DATE) >= c.s
       LEFT JOIN unidades un ON un.id = pt.unidade_id LEFT JOIN tipos_modalidades tm ON tm.id = pt.tipo_modalidade_id
       WHERE pt.deleted_at IS NULL AND pt.usuario_id IS NOT NULL),
k AS (SELECT s, sg, plano_entrega_entrega_id AS e, count(DISTINCT u) AS k FROM pl JOIN planos_trabalhos_entregas l ON l.plano_trabalho_id = pl.id
      WHERE plano_entrega_entrega_id IS NOT NULL GROUP BY ALL),
n AS (SELECT s, sg, 'regime_share_by_unit' AS i, regime AS cat, count(DISTINCT u) AS n FROM pl GROUP BY ALL
      UNION ALL
      SELECT s, sg, 'responsibility_degree', CASE k WHEN 1 THEN '1 servidor' WHEN 2 THEN '2 servidores' WHEN 3 THEN '3 servidores'
             ELSE '4+ servidores' END AS cat, count(*) FROM k GROUP BY ALL),
q AS (SELECT c.s, coalesce(un.sigla, 'N.I.') AS sg, count(*) AS t, count(*) FILTER (nota = 2) AS q2, count(*) FILTER (nota = 5) AS q5
      FROM c JOIN ev ON de <= c.e AND ate >= c.s LEFT JOIN unidades un ON un.id = ev.unidade_id GROUP BY ALL),
v AS (SELECT s, sg, i, cat, n, sum(n) OVER (PARTITION BY s, sg, i) AS t FROM n
      UNION ALL SELECT s, sg, 'inadequate_share', 'Inadequado', q2, t FROM q
      UNION ALL SELECT s, sg, 'exceptional_share', 'Excepcional', q5, t FROM q),
r AS (SELECT *, CAST((20000 * n + t) // (2 * t) AS BIGINT) AS v FROM v)
SELECT r.sg AS unidade_sigla, r.i AS indicador, r.cat AS categoria, r.s AS ciclo, r.v / 100 AS valor, (r.v - b.v) / 100 AS variacao_pp
FROM r LEFT JOIN r b ON b.sg = r.sg AND b.i = r.i AND b.cat = r.cat AND b.s = r.s - INTERVAL 6 MONTH
