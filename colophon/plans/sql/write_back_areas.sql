SELECT
    'reset' AS stage, count(*) AS n_sent, count(*) AS n_matched, count(*) AS n_modified,
    count(*) AS n_papers, count(*) AS n_unknown
FROM labelled
UNION ALL
SELECT
    'label', count(*), count(*), count(*) FILTER (area <> 'Unknown'),
    count(*), count(*) FILTER (area = 'Unknown')
FROM labelled
UNION ALL
SELECT
    'correct', (SELECT count(DISTINCT paper_id) FROM changes), count(change_id),
    count(*) FILTER (corrected.area IS DISTINCT FROM labelled.area),
    count(*), count(*) FILTER (corrected.area = 'Unknown')
FROM corrected JOIN labelled USING (_id)
