-- Mean change of relative grades of the same employees between two regimes.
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
g AS (SELECT *, nota - avg(nota) OVER (PARTITION BY unidade_id) AS rel FROM ev
      WHERE nota IS NOT NULL AND de <= DATE '2026-06-30' AND ate >= DATE '2023-01-01'),
m AS (SELECT usuario_id AS u, trim(tm.nome, ' ') AS regime, avg(rel) AS rel FROM g JOIN tipos_modalidades tm ON tm.id = tipo_modalidade_id
      WHERE usuario_id IS NOT NULL AND trim(tm.nome, ' ') <> 'N.I.' GROUP BY ALL)
SELECT a.regime AS modalidade_a, b.regime AS modalidade_b, count(*) AS servidores, round(avg(b.rel - a.rel), 6) AS diferenca_media,
       round(stddev_samp(b.rel - a.rel) / sqrt(count(*)), 6) AS erro_padrao
FROM m a JOIN m b ON b.u = a.u AND a.regime < b.regime GROUP BY ALL
