-- Rebuilds the whole state of every day. The day numbered 0 stands for the stored tables.
WITH dated_events AS (SELECT *, make_timestamp(epoch_us(logged_at))::DATE AS logged FROM events),
dated_changes AS (SELECT *, make_timestamp(epoch_us(logged_at))::DATE AS logged FROM changes),
days AS (
    SELECT logged AS day, row_number() OVER (ORDER BY logged) AS day_no
    FROM (SELECT logged FROM dated_events UNION SELECT logged FROM dated_changes)
),
known_events AS (
    SELECT day_no, kind, paper_id AS _id, op, doc.venue
    FROM days JOIN dated_events ON logged <= day SEMI JOIN kinds USING (kind)
    QUALIFY row_number() OVER (
        PARTITION BY day_no, kind, paper_id ORDER BY changed_at DESC, event_id DESC
    ) = 1
),
known_changes AS (
    SELECT day_no, paper_id AS _id, change_id, new_area
    FROM days JOIN dated_changes ON logged <= day
    QUALIFY row_number() OVER (
        PARTITION BY day_no, paper_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
known_papers AS (
    SELECT day_no, kind, _id, venue
    FROM (SELECT * FROM papers, (SELECT day_no FROM days UNION ALL SELECT 0))
    ANTI JOIN known_events USING (day_no, kind, _id)
    UNION ALL
    SELECT day_no, kind, _id, venue FROM known_events WHERE op <> 'delete'
),
states AS (
    SELECT
        day_no, kind, _id,
        if(change_id IS NULL, coalesce(area, 'Unknown'), new_area) AS final_area,
        CASE
            WHEN kind = 'article' THEN kind
            WHEN final_area IN ('Database', 'Theory', 'Systems', 'ML-AI', 'Unknown') THEN final_area
            ELSE 'other'
        END AS category
    FROM known_papers
    LEFT JOIN area_rule USING (venue)
    LEFT JOIN known_changes USING (day_no, _id)
),
compared AS (
    SELECT day_no, category, is_in, was_in
    FROM (SELECT day_no, kind, _id, category, true AS is_in FROM states)
    FULL JOIN (SELECT day_no + 1 AS day_no, kind, _id, category, true AS was_in FROM states)
        USING (day_no, kind, _id, category)
),
categories AS (
    SELECT area AS category FROM all_areas UNION ALL SELECT unnest(['article', 'other'])
)
SELECT
    day, category,
    count(is_in) AS n_papers,
    count(is_in) FILTER (was_in IS NULL) AS n_entered,
    count(was_in) FILTER (is_in IS NULL) AS n_left
FROM (SELECT * FROM days, categories) LEFT JOIN compared USING (day_no, category)
GROUP BY day, category
