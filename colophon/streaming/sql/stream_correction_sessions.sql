WITH marked AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER timeline) > 1800e6 AS opens
    FROM changes WHERE curator_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY curator_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY curator_id ORDER BY changed_at) AS number
    FROM marked
)
SELECT curator_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS n_changes, count(*) FILTER (new_area IS NULL) AS n_cleared
FROM numbered GROUP BY curator_id, number
