WITH RECURSIVE claims AS (
    SELECT author, same_as FROM author_aliases WHERE author <> same_as
    UNION
    SELECT same_as, author FROM author_aliases WHERE author <> same_as
),
reachable AS (
    SELECT author, author AS other FROM claims
    UNION
    SELECT reachable.author, same_as FROM reachable JOIN claims ON claims.author = other
),
signed AS (
    SELECT author, [kind, _id] AS paper, coalesce(smallest, author) AS person
    FROM authorships
    LEFT JOIN (SELECT author, min(other) AS smallest FROM reachable GROUP BY author) USING (author)
)
SELECT
    author,
    first(author) OVER (PARTITION BY person ORDER BY n_papers DESC, author) AS canonical,
    n_papers, person_papers
FROM (SELECT author, person, count(*) AS n_papers FROM signed GROUP BY ALL)
JOIN (SELECT person, count(DISTINCT paper) AS person_papers FROM signed GROUP BY ALL) USING (person)
