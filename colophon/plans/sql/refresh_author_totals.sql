SELECT
    author,
    count(*) FILTER (is_current AND kind = 'article') AS n_journal,
    count(*) FILTER (is_current AND kind = 'inproceedings') AS n_conf,
    n_journal - count(*) FILTER (NOT is_current AND kind = 'article') AS delta_journal,
    n_conf - count(*) FILTER (NOT is_current AND kind = 'inproceedings') AS delta_conf
FROM (
    SELECT kind, unnest(authors) AS author, true AS is_current FROM merged
    UNION ALL
    SELECT kind, author, false FROM credits
)
WHERE author IS NOT NULL
GROUP BY author HAVING delta_journal <> 0 OR delta_conf <> 0
