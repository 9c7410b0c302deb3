SELECT author, count(*) AS n_papers
FROM (SELECT unnest(authors) AS author FROM merged WHERE area = 'Database')
WHERE author IS NOT NULL
GROUP BY author ORDER BY n_papers DESC, author LIMIT 20
