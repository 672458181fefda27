WITH scored AS (
    SELECT page, article_idx, popularity,
           if(age_days > 3650, 0, exp(-ln(2) * greatest(age_days, 0) / 7)) AS decayed,
           0.7 * popularity + 0.3 * decayed AS score
    FROM servable_articles
)
SELECT page, row_number() OVER (ORDER BY round(score, 9) DESC, article_idx) AS rank,
       score, popularity, decayed AS recency
FROM scored
