SELECT author, count(*) FILTER (kind = 'article') AS n_journal, count(area) AS n_in_area
FROM credits WHERE kind = 'article' OR area = 'Database'
GROUP BY author
