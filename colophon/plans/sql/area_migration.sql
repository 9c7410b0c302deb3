SELECT *, n_authors / sum(n_authors) OVER (PARTITION BY decade, from_area) AS share
FROM (
    SELECT a.decade, a.area AS from_area, coalesce(b.area, 'none') AS to_area, count(*) AS n_authors
    FROM main_areas a
    LEFT JOIN main_areas b
        ON b.author = a.author AND b.decade[:4]::INTEGER = a.decade[:4]::INTEGER + 10
    WHERE a.decade <> '2010s'
    GROUP BY ALL
)
