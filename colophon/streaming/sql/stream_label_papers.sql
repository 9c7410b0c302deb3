WITH written AS (
    SELECT *, CASE WHEN regexp_full_match(doc.year, ' *[+-]?[0-9]{1,9} *')
        THEN trim(doc.year)::INTEGER END AS yr
    FROM events WHERE kind = 'inproceedings' AND op <> 'delete'
)
SELECT event_id, paper_id, changed_at, doc.venue AS booktitle, coalesce(area, 'Unknown') AS area,
    CASE WHEN yr BETWEEN 1950 AND 2019 THEN (yr - yr % 10)::VARCHAR || 's' END AS decade
FROM written LEFT JOIN area_rule ON area_rule.venue = doc.venue
