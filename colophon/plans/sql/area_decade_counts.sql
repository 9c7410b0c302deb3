SELECT decade, area, count(*) AS n_papers
FROM papers WHERE kind = 'inproceedings' AND decade IS NOT NULL
GROUP BY ALL ORDER BY decade, area
