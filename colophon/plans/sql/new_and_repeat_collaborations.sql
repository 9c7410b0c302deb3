SELECT yr, count(*) AS n_pairs, count(*) FILTER (gap IS NULL) AS n_new, count(gap) AS n_repeat,
    avg(gap) AS mean_gap
FROM (
    SELECT yr, yr - lag(yr) OVER (PARTITION BY author, coauthor ORDER BY yr) AS gap
    FROM coauthorships WHERE author < coauthor AND decade IS NOT NULL
    GROUP BY author, coauthor, yr
)
GROUP BY yr
