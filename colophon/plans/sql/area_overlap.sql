WITH cohorts AS (SELECT DISTINCT area, author FROM credits)
SELECT *, n_both / nullif(n_a + n_b - n_both, 0) AS jaccard
FROM (
    SELECT
        a.area AS area_a,
        b.area AS area_b,
        (SELECT count(*) FROM cohorts WHERE area = a.area) AS n_a,
        (SELECT count(*) FROM cohorts WHERE area = b.area) AS n_b,
        (
            SELECT count(*) FROM cohorts x JOIN cohorts y USING (author)
            WHERE x.area = a.area AND y.area = b.area
        ) AS n_both
    FROM named_areas a JOIN named_areas b ON a.area < b.area
)
