SELECT author, count(DISTINCT area)::INTEGER AS n_areas
FROM credits WHERE area <> 'Unknown' GROUP BY author
