SELECT page, date_diff('microsecond', published_at, TIMESTAMP '2025-03-01') / 86400e6 AS age_days,
       CASE WHEN age_days > 180 THEN 0.1 WHEN age_days > 90 THEN 0.2 WHEN age_days > 30 THEN 0.4
            WHEN age_days > 7 THEN 0.6 WHEN age_days > 1 THEN 0.8 ELSE 1.0 END::DOUBLE AS recency,
       strftime(published_at, '%Y-%m-%d') AS published_on
FROM article_catalogue
