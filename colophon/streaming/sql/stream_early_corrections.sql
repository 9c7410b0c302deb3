SELECT
    event_id, change_id, paper_id,
    coalesce(area, 'Unknown') AS rule_area,
    new_area,
    new_area IS DISTINCT FROM rule_area AS overruled,
    (epoch_us(c.changed_at) - epoch_us(e.changed_at)) // 1000000 AS delay_seconds
FROM events e JOIN changes c USING (paper_id)
LEFT JOIN area_rule ON area_rule.venue = doc.venue
WHERE op = 'insert' AND kind = 'inproceedings'
    AND epoch_us(c.changed_at) - epoch_us(e.changed_at) BETWEEN 0 AND 86400e6
