SELECT booktitle, venue AS suggested_venue, area_rule.area AS suggested_area, count(*) AS n_papers
FROM labelled
JOIN area_rule ON upper(regexp_extract(booktitle, '[A-Za-z0-9]+')) = split_part(venue, ' ', 1)
WHERE labelled.area = 'Unknown'
GROUP BY ALL
