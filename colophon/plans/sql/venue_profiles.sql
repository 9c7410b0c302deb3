SELECT kind, venue, n_papers, first_year, last_year, coalesce(n_authors, 0) AS n_authors,
    coalesce(n_returning, 0) AS n_returning, top_author
FROM (
    SELECT kind, venue, count(*) AS n_papers, min(yr) FILTER (decade IS NOT NULL) AS first_year,
        max(yr) FILTER (decade IS NOT NULL) AS last_year
    FROM papers WHERE venue IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT kind, venue, count(*) AS n_authors, count(*) FILTER (n > 1) AS n_returning,
        first(author ORDER BY n DESC, author) AS top_author
    FROM (SELECT kind, venue, author, count(*) AS n FROM authorships GROUP BY ALL)
    GROUP BY ALL
) USING (kind, venue)
