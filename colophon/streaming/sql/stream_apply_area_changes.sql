SELECT _id, area, change_id AS last_change_id, changed_at AS last_changed_at FROM corrected
