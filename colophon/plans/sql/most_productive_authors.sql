SELECT author, count(*) AS n_papers FROM credits WHERE yr >= 2000
GROUP BY author ORDER BY n_papers DESC, author LIMIT 5
