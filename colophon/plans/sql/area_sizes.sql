SELECT p.decade, p.area, count(DISTINCT _id) AS n_papers, count(DISTINCT author) AS n_members
FROM papers p LEFT JOIN credits USING (kind, _id)
WHERE p.area <> 'Unknown' AND p.decade IS NOT NULL
GROUP BY ALL HAVING n_members > 0
