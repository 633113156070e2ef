-- Share of work-plan evaluations graded 5 per unit, 2025 cycle.
WITH g AS (SELECT coalesce(un.sigla, 'N.I.') AS unidade_sigla, coalesce(un.nome, 'N.I.') AS unidade_nome,
           count(*) AS total, count(nota) AS ng, sum(nota) AS sn, min(nota) AS mn, max(nota) AS mx,
           count(*) FILTER (WHERE nota = 1) AS q1, count(*) FILTER (WHERE nota = 2) AS q2,
           count(*) FILTER (WHERE nota = 3) AS q3, count(*) FILTER (WHERE nota = 4) AS q4,
           count(*) FILTER (WHERE nota = 5) AS q5
    FROM (SELECT a.id, pl.unidade_id, CASE trim(CASE WHEN ltrim(tan.nota) LIKE '"%' AND json_valid(tan.nota) THEN json_extract_string(tan.nota, '$') ELSE tan.nota END, ' ') WHEN 'Não executado' THEN 1 WHEN 'Inadequado' THEN 2 WHEN 'Adequado' THEN 3 WHEN 'Alto desempenho' THEN 4 WHEN 'Excepcional' THEN 5 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS nota
    FROM (SELECT DISTINCT id, plano_trabalho_consolidacao_id, tipo_avaliacao_nota_id FROM avaliacoes WHERE deleted_at IS NULL) a
    JOIN planos_trabalhos_consolidacoes c ON c.id = a.plano_trabalho_consolidacao_id
    JOIN (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl ON pl.id = c.plano_trabalho_id
    JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id) ev LEFT JOIN unidades un ON un.id = ev.unidade_id GROUP BY 1, 2), r AS (SELECT *, CAST((20000 * CAST(q5 AS HUGEINT) + total) // (2 * CAST(total AS HUGEINT)) AS DOUBLE) / 100 AS p FROM g)
SELECT unidade_sigla, unidade_nome, CAST(total AS BIGINT) AS total_avaliacoes_pt, CAST(q5 AS BIGINT) AS qtd_excepcional,
       p AS perc_excepcional,
       CASE WHEN p >= 40 THEN 'Reconhecimento elevado' WHEN p >= 20 THEN 'Desempenho diferenciado'
            WHEN p >= 5 THEN 'Destaque pontual' ELSE 'Escala subutilizada' END AS nivel_reconhecimento
FROM r
