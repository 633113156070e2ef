-- Gap between mean work-plan and delivery-plan grades per unit id, 2025 cycle.
WITH pt AS (SELECT unidade_id, count(*) AS n, CASE WHEN count(nota) > 0 THEN (200 * sum(nota) + count(nota)) // (2 * count(nota)) END AS m
            FROM (SELECT a.id, pl.unidade_id, CASE trim(CASE WHEN ltrim(tan.nota) LIKE '"%' AND json_valid(tan.nota) THEN json_extract_string(tan.nota, '$') ELSE tan.nota END, ' ') WHEN 'Não executado' THEN 1 WHEN 'Inadequado' THEN 2 WHEN 'Adequado' THEN 3 WHEN 'Alto desempenho' THEN 4 WHEN 'Excepcional' THEN 5 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS nota
    FROM (SELECT DISTINCT id, plano_trabalho_consolidacao_id, tipo_avaliacao_nota_id FROM avaliacoes WHERE deleted_at IS NULL) a
    JOIN planos_trabalhos_consolidacoes c ON c.id = a.plano_trabalho_consolidacao_id
    JOIN (SELECT pt.id, pt.usuario_id, pt.unidade_id, pt.tipo_modalidade_id, pt.data_inicio, pt.data_fim
    FROM planos_trabalhos pt WHERE pt.deleted_at IS NULL AND CAST(pt.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pt.data_fim AS DATE) >= DATE '2025-01-01') pl ON pl.id = c.plano_trabalho_id
    JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id) x WHERE unidade_id IS NOT NULL GROUP BY unidade_id),
pe AS (SELECT unidade_id, count(*) AS n, CASE WHEN count(nota) > 0 THEN (200 * sum(nota) + count(nota)) // (2 * count(nota)) END AS m
       FROM (SELECT a.id, pe.unidade_id, CASE trim(CASE WHEN ltrim(tan.nota) LIKE '"%' AND json_valid(tan.nota) THEN json_extract_string(tan.nota, '$') ELSE tan.nota END, ' ') WHEN 'Não executado' THEN 1 WHEN 'Inadequado' THEN 2 WHEN 'Adequado' THEN 3 WHEN 'Alto desempenho' THEN 4 WHEN 'Excepcional' THEN 5 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS nota
    FROM (SELECT DISTINCT id, plano_entrega_id, tipo_avaliacao_nota_id FROM avaliacoes WHERE deleted_at IS NULL) a
    JOIN planos_entregas pe ON pe.id = a.plano_entrega_id
    JOIN tipos_avaliacoes_notas tan ON tan.id = a.tipo_avaliacao_nota_id
    WHERE pe.deleted_at IS NULL AND CAST(pe.data_inicio AS DATE) <= DATE '2025-12-31' AND CAST(pe.data_fim AS DATE) >= DATE '2025-01-01') y WHERE unidade_id IS NOT NULL GROUP BY unidade_id),
j AS (SELECT pt.unidade_id, pt.n AS npt, pt.m AS mpt, pe.n AS npe, pe.m AS mpe, pt.m - pe.m AS gap
      FROM pt JOIN pe ON pt.unidade_id = pe.unidade_id)
SELECT j.unidade_id, coalesce(un.sigla, 'N.I.') AS unidade_sigla, coalesce(un.nome, 'N.I.') AS unidade_nome,
       CAST(npt AS BIGINT) AS total_avaliacoes_pt, CAST(mpt AS DOUBLE) / 100 AS media_nota_pt,
       CAST(npe AS BIGINT) AS total_avaliacoes_pe, CAST(mpe AS DOUBLE) / 100 AS media_nota_pe,
       CAST(abs(gap) AS DOUBLE) / 100 AS diferenca_absoluta, CAST(gap AS DOUBLE) / 100 AS diferenca_direcional,
       CASE WHEN abs(gap) <= 100 THEN 'Coerente' WHEN abs(gap) <= 200 THEN 'Divergencia moderada'
            ELSE 'Alta divergencia' END AS classificacao_coerencia,
       CASE WHEN gap > 0 THEN 'PT > PE' WHEN gap < 0 THEN 'PE > PT' ELSE 'Sem diferenca' END AS direcao_divergencia
FROM j LEFT JOIN unidades un ON un.id = j.unidade_id
