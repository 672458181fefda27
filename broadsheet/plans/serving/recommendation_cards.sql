SELECT rerank_id, rank, page, published_on,
       round(score::DECIMAL(18, 9), 4)::DOUBLE AS shown_score,
       round((popularity * 100)::DECIMAL(18, 9), 1)::DOUBLE AS popularity_percent,
       round((model_score * 100)::DECIMAL(18, 9), 1)::DOUBLE AS model_percent,
       CASE WHEN published_on::DATE >= DATE '2025-03-01' - 7 THEN 'Última semana'
            WHEN published_on::DATE >= DATE '2025-03-01' - 30 THEN 'Último mês'
            ELSE 'Mais antigo' END AS freshness
FROM rerank_candidates
