-- All servable articles in the order in which new users are offered them.
WITH scored AS (SELECT *, 0.7 * popularity + 0.3 * recency AS score FROM servable_articles)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, article_idx)::INT AS rank,
       page, score, popularity, recency, published_on
FROM scored
