WITH applied AS (
    SELECT
        *,
        CASE WHEN _id IS NULL THEN NULL
            WHEN row_number() OVER history = 1 THEN area
            ELSE lag(new_area) OVER history END AS previous_area,
        _id IS NOT NULL AND lead(change_id) OVER history IS NULL AS is_final
    FROM changes LEFT JOIN labelled ON _id = paper_id
    WINDOW history AS (PARTITION BY paper_id ORDER BY changed_at, change_id)
)
SELECT
    change_id, paper_id, previous_area, new_area,
    CASE WHEN _id IS NULL THEN 'unmatched'
        WHEN previous_area IS NOT DISTINCT FROM new_area THEN 'unchanged'
        ELSE 'modified' END AS outcome,
    is_final
FROM applied
