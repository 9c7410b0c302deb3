SELECT kind, _id, author_pos::INTEGER AS author_pos, author, area, decade
FROM (SELECT *, unnest(authors) AS author, generate_subscripts(authors, 1) AS author_pos FROM papers)
WHERE author IS NOT NULL
