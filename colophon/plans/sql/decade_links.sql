SELECT DISTINCT decade, author AS author_a, coauthor AS author_b
FROM coauthorships WHERE decade IS NOT NULL AND author < coauthor
