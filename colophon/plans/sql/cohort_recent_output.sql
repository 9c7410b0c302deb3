SELECT area, author, n_papers
FROM (SELECT DISTINCT area, author FROM credits WHERE area <> 'Unknown')
JOIN (SELECT author, count(*) FILTER (yr >= 2000) AS n_papers FROM credits GROUP BY author)
USING (author)
