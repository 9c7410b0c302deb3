SELECT kind, decade, count(_id) AS n_papers
FROM (SELECT kind, unnest(range(1950, 2020, 10))::VARCHAR || 's' AS decade FROM kinds)
LEFT JOIN papers USING (kind, decade)
GROUP BY ALL
