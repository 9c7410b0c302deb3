SELECT decade, area, sum(n_collab)::DOUBLE / count(*) AS avg_collaborators
FROM members JOIN degrees USING (author, decade)
GROUP BY ALL ORDER BY decade, area
