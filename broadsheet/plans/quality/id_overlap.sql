SELECT count(c.page) AS n_catalogue, count(h.page) AS n_history,
       count(*) FILTER (c.page = h.page) AS n_common,
       n_history - n_common AS n_only_history,
       n_catalogue - n_common AS n_only_catalogue,
       if(n_history = 0, 0, n_common / n_history) AS coverage,
       coverage < 0.5 AS low_coverage
FROM article_catalogue c
FULL JOIN interaction_popularity h ON c.page = h.page
