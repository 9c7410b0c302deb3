SELECT _id, booktitle, area, change_id IS NOT NULL AS updated FROM corrected
