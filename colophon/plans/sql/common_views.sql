-- Views that the SQL definitions share. They follow `WITH` and are written for DuckDB.
area_rule AS (
    SELECT area, unnest(venues) AS venue
    FROM (VALUES
        ('Database', ['SIGMOD Conference', 'VLDB', 'ICDE', 'PODS']),
        ('Theory', ['STOC', 'FOCS', 'SODA', 'ICALP']),
        ('Systems', ['SIGCOMM', 'ISCA', 'HPCA', 'PLDI']),
        ('ML-AI', ['ICML', 'NIPS', 'AAAI', 'IJCAI'])
    ) AS rule(area, venues)
),
named_areas AS (SELECT DISTINCT area FROM area_rule),
all_areas AS (SELECT area FROM named_areas UNION ALL SELECT 'Unknown'),
kinds AS (SELECT unnest(['article', 'inproceedings']) AS kind),
labelled AS (
    SELECT inproceedings.*, coalesce(area, 'Unknown') AS area
    FROM inproceedings LEFT JOIN area_rule ON venue = booktitle
),
papers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]{1,9} *') THEN trim(year)::INTEGER END AS yr,
        CASE WHEN yr BETWEEN 1950 AND 2019 THEN (yr - yr % 10)::VARCHAR || 's' END AS decade,
        CASE WHEN authors IS NOT NULL
            THEN coalesce(array_to_string(authors, '|'), '') END AS author_list
    FROM (
        SELECT 'article' AS kind, _id, year, authors, journal AS venue, title, page_range,
            NULL AS area
        FROM article
        UNION ALL
        SELECT 'inproceedings', _id, year, authors, booktitle, title, page_range, area
        FROM labelled
    )
),
credits AS (
    SELECT *
    FROM (SELECT kind, _id, venue, area, yr, decade, unnest(authors) AS author FROM papers)
    WHERE author IS NOT NULL
),
authorships AS (SELECT DISTINCT * FROM credits),
coauthorships AS (
    SELECT a.*, b.author AS coauthor
    FROM authorships a JOIN authorships b USING (kind, _id)
    WHERE a.author <> b.author
),
links AS (SELECT DISTINCT author, coauthor FROM coauthorships),
degrees AS (
    SELECT author, decade, count(DISTINCT coauthor) AS n_collab
    FROM coauthorships WHERE decade IS NOT NULL GROUP BY ALL
),
members AS (
    SELECT DISTINCT author, decade, area FROM credits WHERE area <> 'Unknown' AND decade IS NOT NULL
),
main_areas AS (
    SELECT author, decade, area
    FROM authorships WHERE area <> 'Unknown' AND decade IS NOT NULL
    GROUP BY author, decade, area
    QUALIFY row_number() OVER (PARTITION BY author, decade ORDER BY count(*) DESC, area) = 1
),
kind_totals AS (
    SELECT
        author,
        count(*) FILTER (kind = 'article') AS n_journal,
        count(*) FILTER (kind = 'inproceedings') AS n_conf
    FROM credits GROUP BY author
),
changes AS (SELECT DISTINCT * FROM area_changes),
corrected AS (
    SELECT _id, booktitle, change_id, changed_at, if(change_id IS NULL, area, new_area) AS area
    FROM labelled LEFT JOIN changes ON paper_id = _id
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, change_id DESC) = 1
),
events AS (SELECT DISTINCT * FROM paper_feed),
latest_events AS (
    SELECT *, paper_id AS _id FROM events
    QUALIFY row_number() OVER (
        PARTITION BY kind, paper_id ORDER BY changed_at DESC, event_id DESC
    ) = 1
),
merged AS (
    SELECT stored.*, CASE WHEN kind = 'inproceedings' THEN coalesce(area, 'Unknown') END AS area
    FROM (
        SELECT kind, _id, year, authors, venue, title, page_range
        FROM papers ANTI JOIN latest_events USING (kind, _id)
        UNION ALL
        SELECT kind, _id, doc.year, doc.authors, doc.venue, doc.title, doc.page_range
        FROM latest_events SEMI JOIN kinds USING (kind) WHERE op <> 'delete'
    ) stored LEFT JOIN area_rule USING (venue)
)
