SELECT 'article' AS kind, count(*) AS n_papers FROM article
UNION ALL
SELECT 'inproceedings', count(*) FROM inproceedings
