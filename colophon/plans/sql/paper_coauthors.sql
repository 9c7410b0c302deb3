SELECT author, coauthor, decade, kind, _id FROM coauthorships WHERE decade IS NOT NULL
