WITH entries AS (
    SELECT * FROM venue_areas
    QUALIFY row_number() OVER (
        PARTITION BY venue ORDER BY listed_on DESC NULLS LAST, area NULLS LAST
    ) = 1
)
SELECT _id, booktitle, labelled.area AS old_area, coalesce(entries.area, 'Unknown') AS new_area
FROM labelled LEFT JOIN entries ON venue = booktitle
WHERE old_area <> new_area
