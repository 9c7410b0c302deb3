SELECT p.decade, least(a.area, b.area) AS area_a, greatest(a.area, b.area) AS area_b,
    count(*) AS n_pairs
FROM (SELECT DISTINCT author, coauthor, decade FROM coauthorships WHERE author < coauthor) p
JOIN main_areas a ON a.author = p.author AND a.decade = p.decade
JOIN main_areas b ON b.author = p.coauthor AND b.decade = p.decade
GROUP BY ALL
