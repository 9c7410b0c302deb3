SELECT
    kind, _id, year,
    CASE WHEN authors IS NOT NULL
        THEN coalesce(array_to_string(authors, '|'), '') END AS author_list,
    venue, title, page_range, area
FROM merged
