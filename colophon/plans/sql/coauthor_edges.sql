SELECT DISTINCT author, coauthor, decade FROM coauthorships WHERE decade IS NOT NULL
