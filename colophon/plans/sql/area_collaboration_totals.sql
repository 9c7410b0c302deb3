SELECT
    decade, area, n_papers,
    count(*) AS n_members,
    count(n_collab) AS n_connected,
    coalesce(sum(n_collab), 0)::BIGINT AS total_collaborators,
    n_papers / n_members AS papers_per_member
FROM members
LEFT JOIN degrees USING (author, decade)
JOIN (SELECT decade, area, count(*) AS n_papers FROM papers GROUP BY ALL) USING (decade, area)
GROUP BY decade, area, n_papers
