SELECT
    area, yr, n_papers,
    (sum(n_papers) OVER (PARTITION BY area ORDER BY yr))::BIGINT AS running_total,
    avg(n_papers) OVER (PARTITION BY area ORDER BY yr ROWS 4 PRECEDING) AS mean_5y,
    n_papers / nullif(sum(n_papers) OVER (PARTITION BY yr), 0) AS share
FROM (
    SELECT area, yr, count(_id) AS n_papers
    FROM (SELECT area, unnest(range(1950, 2020))::INTEGER AS yr FROM all_areas)
    LEFT JOIN papers USING (area, yr)
    GROUP BY ALL
)
