WITH named AS (
    SELECT event_id, changed_at, paper_id, unnest(doc.authors) AS author
    FROM events WHERE op <> 'delete'
)
SELECT a.author AS author_a, b.author AS author_b, a.changed_at AS first_seen,
    a.paper_id AS first_paper_id
FROM named a JOIN named b USING (event_id)
ANTI JOIN links ON links.author = a.author AND links.coauthor = b.author
WHERE a.author < b.author
QUALIFY row_number() OVER (PARTITION BY a.author, b.author ORDER BY a.changed_at, event_id) = 1
