SELECT author, min(area) AS area_a, max(area) AS area_b, min_by(n, area) AS n_a,
    max_by(n, area) AS n_b
FROM (SELECT author, area, count(*) AS n FROM credits WHERE area <> 'Unknown' GROUP BY ALL)
GROUP BY author HAVING count(*) = 2
