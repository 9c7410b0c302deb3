SELECT decade, area, sum(n_collab)::BIGINT AS total_collaborators
FROM members JOIN degrees USING (author, decade) GROUP BY ALL
