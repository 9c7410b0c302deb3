WITH titled AS (
    SELECT authorships.*, regexp_replace(lower(title), '[^\pL\p{Nd}]', '', 'g') AS title_key
    FROM authorships JOIN papers USING (kind, _id)
    WHERE title_key <> ''
)
SELECT c._id AS conference_id, a._id AS article_id, a.yr - c.yr AS lag_years,
    count(*)::INTEGER AS n_shared_authors
FROM titled c JOIN titled a USING (title_key, author)
WHERE c.kind = 'inproceedings' AND a.kind = 'article' AND a.yr - c.yr BETWEEN 0 AND 5
GROUP BY conference_id, article_id, lag_years
QUALIFY row_number() OVER (PARTITION BY conference_id ORDER BY lag_years, article_id) = 1
