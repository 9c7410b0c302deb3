SELECT kind, _id, defect, defect IN ('year_not_integer', 'authors_null', 'author_null') AS fatal
FROM (
    SELECT kind, _id, unnest([
        CASE WHEN year IS NULL THEN 'year_null' END,
        CASE WHEN year IS NOT NULL AND yr IS NULL THEN 'year_not_integer' END,
        CASE WHEN yr NOT BETWEEN 1950 AND 2019 THEN 'year_out_of_range' END,
        CASE WHEN authors IS NULL THEN 'authors_null' END,
        CASE WHEN len(authors) = 0 THEN 'authors_empty' END,
        CASE WHEN list_count(authors) < len(authors) THEN 'author_null' END,
        CASE WHEN list_unique(authors) < list_count(authors) THEN 'author_repeated' END,
        CASE WHEN venue IS NULL THEN 'venue_null' END
    ]) AS defect
    FROM papers
)
WHERE defect IS NOT NULL
