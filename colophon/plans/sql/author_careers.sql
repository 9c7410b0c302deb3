WITH years AS (
    SELECT author, yr, count(*) AS n, yr - rank() OVER (PARTITION BY author ORDER BY yr) AS run
    FROM authorships WHERE decade IS NOT NULL GROUP BY author, yr
)
SELECT
    author,
    sum(n)::BIGINT AS n_papers,
    min(yr) AS first_year,
    max(yr) AS last_year,
    count(*)::INTEGER AS active_years,
    max(run_length)::INTEGER AS longest_streak,
    first(yr ORDER BY n DESC, yr) AS peak_year
FROM (SELECT *, count(*) OVER (PARTITION BY author, run) AS run_length FROM years)
GROUP BY author
