SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    kind, op,
    count(DISTINCT event_id) AS n_events,
    count(DISTINCT paper_id) AS n_papers,
    count(DISTINCT event_id) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 3600e6) AS n_late,
    count(*) - count(DISTINCT event_id) AS n_repeats
FROM paper_feed GROUP BY ALL
