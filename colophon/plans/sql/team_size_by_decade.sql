SELECT
    kind, decade,
    count(*) AS n_papers,
    count(*) FILTER (size = 1) / count(*) AS solo_share,
    avg(size) AS mean_size,
    list(size ORDER BY size)[(count(*) + 1) // 2] AS median_size,
    list(size ORDER BY size)[(9 * count(*) + 9) // 10] AS p90_size,
    max(size) AS max_size
FROM (SELECT kind, decade, list_unique(authors)::INTEGER AS size FROM papers)
WHERE decade IS NOT NULL AND size > 0
GROUP BY kind, decade
