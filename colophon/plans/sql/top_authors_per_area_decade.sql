SELECT
    decade, area,
    (row_number() OVER (PARTITION BY decade, area ORDER BY count(*) DESC, author))::INTEGER AS rank,
    author,
    count(*) AS n_papers
FROM credits WHERE area <> 'Unknown' AND decade IS NOT NULL
GROUP BY decade, area, author
QUALIFY rank <= 20
