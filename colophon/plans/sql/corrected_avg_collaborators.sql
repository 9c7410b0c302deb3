SELECT decade, area, sum(n_collab)::DOUBLE / count(*) AS avg_collaborators
FROM (
    SELECT DISTINCT author, decade, corrected.area
    FROM credits JOIN corrected USING (_id)
    WHERE kind = 'inproceedings' AND corrected.area <> 'Unknown'
) JOIN degrees USING (author, decade)
GROUP BY ALL ORDER BY decade, area
