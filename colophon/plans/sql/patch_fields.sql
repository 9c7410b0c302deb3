SELECT
    _id,
    if(event_id IS NULL, title, doc.title) AS title,
    if(event_id IS NULL, page_range, doc.page_range) AS page_range
FROM inproceedings
LEFT JOIN (SELECT * FROM latest_events WHERE kind = 'inproceedings' AND op <> 'delete') USING (_id)
