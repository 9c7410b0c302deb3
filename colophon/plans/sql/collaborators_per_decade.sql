SELECT decade, avg(n_collab) AS avg_collaborators FROM degrees GROUP BY decade
