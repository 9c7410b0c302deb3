WITH active AS (SELECT DISTINCT author, yr FROM credits WHERE decade IS NOT NULL),
follow_ups AS (
    SELECT author, min(yr) AS cohort_year, unnest(range(1, 11))::INTEGER AS years_later
    FROM active GROUP BY author
)
SELECT cohort_year, years_later, count(*) AS cohort_size, count(yr) AS n_active,
    n_active / cohort_size AS retention
FROM follow_ups f LEFT JOIN active a ON a.author = f.author AND yr = cohort_year + years_later
WHERE cohort_year + years_later <= 2019
GROUP BY cohort_year, years_later
