SELECT coalesce(k, 'all') AS kind, coalesce(a, 'all') AS area, coalesce(d, 'all') AS decade,
    count(DISTINCT paper) AS n_papers, count(DISTINCT author) AS n_authors
FROM (
    SELECT kind AS k, coalesce(p.area, 'none') AS a, coalesce(p.decade, 'none') AS d,
        [kind, _id] AS paper, author
    FROM papers p LEFT JOIN credits USING (kind, _id)
)
GROUP BY CUBE (k, a, d)
