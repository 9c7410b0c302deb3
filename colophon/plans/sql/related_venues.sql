WITH attendance AS (
    SELECT venue, author, count(*) OVER (PARTITION BY venue) AS size
    FROM credits WHERE kind = 'inproceedings' GROUP BY venue, author
),
shared AS (
    SELECT a.venue, b.venue AS related, count(*) AS n_shared,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM attendance a JOIN attendance b USING (author)
    WHERE a.venue <> b.venue
    GROUP BY a.venue, b.venue, a.size, b.size
)
SELECT
    venue,
    (row_number() OVER (PARTITION BY venue ORDER BY jaccard DESC, related))::INTEGER AS rank,
    related, n_shared, jaccard
FROM shared QUALIFY rank <= 5
