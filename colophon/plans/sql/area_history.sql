WITH steps AS (
    SELECT _id, area, NULL AS changed_at, NULL AS change_id FROM labelled
    UNION ALL
    SELECT _id, new_area, changed_at, change_id FROM changes JOIN labelled ON _id = paper_id
),
versions AS (
    SELECT * FROM steps
    QUALIFY change_id IS NULL OR area IS DISTINCT FROM
        lag(area) OVER (PARTITION BY _id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT _id, (row_number() OVER history)::INTEGER AS version, area, changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to
FROM versions
WINDOW history AS (PARTITION BY _id ORDER BY changed_at NULLS FIRST, change_id)
