SELECT
    row_number() OVER (ORDER BY author, yr NULLS LAST, kind, _id) AS entry_no,
    author,
    row_number() OVER (PARTITION BY author ORDER BY yr NULLS LAST, kind, _id) AS paper_no,
    yr, kind, _id
FROM authorships
