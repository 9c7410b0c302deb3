SELECT author, decade, area, n_collab FROM members JOIN degrees USING (author, decade)
