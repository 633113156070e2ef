-- Employees who graded each other or themselves; the others' mean is taken over the single evaluations.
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
g AS (SELECT * FROM ev WHERE nota IS NOT NULL AND avaliador_id IS NOT NULL AND usuario_id IS NOT NULL
      AND NOT EXISTS (FROM tipos_avaliacoes ta WHERE ta.id = tipo_avaliacao_id AND ta.nome = 'Autoavaliação')),
m AS (SELECT DISTINCT x.avaliador_id AS a, x.usuario_id AS b FROM g x JOIN g y ON y.avaliador_id = x.usuario_id AND y.usuario_id = x.avaliador_id
      WHERE x.avaliador_id <= x.usuario_id),
side AS (SELECT m.a, m.b, g.avaliador_id AS who,
                count(*) FILTER (WHERE g.usuario_id = if(g.avaliador_id = m.a, m.b, m.a)) AS n,
                sum(nota) FILTER (WHERE g.usuario_id = if(g.avaliador_id = m.a, m.b, m.a)) AS s,
                count(*) FILTER (WHERE g.usuario_id NOT IN (m.a, m.b)) AS rn, sum(nota) FILTER (WHERE g.usuario_id NOT IN (m.a, m.b)) AS rs
         FROM m JOIN g ON g.avaliador_id IN (m.a, m.b) GROUP BY ALL),
r AS (SELECT *, CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100 AS media,
             CASE WHEN rn > 0 THEN CAST((200 * rs + rn) // (2 * rn) AS DOUBLE) / 100 END AS demais FROM side)
SELECT x.a AS servidor_a, x.b AS servidor_b, x.n AS avaliacoes_ab, x.media AS media_ab, x.demais AS media_a_demais,
       y.n AS avaliacoes_ba, y.media AS media_ba, y.demais AS media_b_demais
FROM r x JOIN r y ON y.a = x.a AND y.b = x.b AND x.who = x.a AND y.who = x.b
