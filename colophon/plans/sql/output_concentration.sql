WITH outputs AS (
    SELECT
        decade, area,
        count(*) AS output,
        row_number() OVER (PARTITION BY decade, area ORDER BY count(*) DESC) AS place,
        count(*) OVER (PARTITION BY decade, area) AS n_authors
    FROM authorships WHERE kind = 'inproceedings' AND decade IS NOT NULL
    GROUP BY decade, area, author
)
SELECT
    decade, area, n_authors,
    sum((n_authors + 1 - 2 * place) * output) / (n_authors * sum(output)) AS gini,
    sum(output) FILTER (place <= (n_authors + 9) // 10) / sum(output) AS top_tenth_share
FROM outputs GROUP BY decade, area, n_authors
