SELECT
    author,
    (row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, coauthor))::INTEGER AS rank,
    coauthor,
    count(*) AS n_papers,
    min(yr) FILTER (decade IS NOT NULL) AS first_year,
    max(yr) FILTER (decade IS NOT NULL) AS last_year
FROM coauthorships GROUP BY author, coauthor
QUALIFY rank <= 3
