WITH periods AS (
    SELECT page, visited_at, unnest(['day', 'week']) AS grain
    FROM explode_visits
    WHERE visited_at IS NOT NULL
), counts AS (
    SELECT grain, date_trunc(grain, visited_at)::DATE AS period_start, page, count(*) AS n
    FROM periods
    GROUP BY ALL
)
SELECT grain, period_start, page, n AS n_interactions,
       coalesce((n - min(n) OVER w) / nullif(max(n) OVER w - min(n) OVER w, 0), 0.5) AS popularity
FROM counts
WINDOW w AS (PARTITION BY grain, period_start)
