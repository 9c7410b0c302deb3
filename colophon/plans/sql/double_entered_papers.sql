SELECT kind, _id, min(_id) OVER copies AS kept_id, count(*) OVER copies AS n_copies
FROM papers WHERE title <> '' AND list_count(authors) > 0
WINDOW copies AS (PARTITION BY kind, year, venue, title, page_range, authors)
QUALIFY n_copies > 1
