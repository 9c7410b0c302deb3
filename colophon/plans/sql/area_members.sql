SELECT author, decade, area, coalesce(n_collab, 0) AS n_collab
FROM members LEFT JOIN degrees USING (author, decade)
