SELECT
    kind, venue,
    count(*)::INTEGER AS n_years,
    exp(regr_slope(ln(n), yr)) AS growth_factor,
    exp(avg(ln(n)) + regr_slope(ln(n), yr) * (2020 - avg(yr))) AS forecast_2020
FROM (
    SELECT kind, venue, yr, count(*) AS n
    FROM papers WHERE decade IS NOT NULL AND venue IS NOT NULL GROUP BY ALL
)
GROUP BY kind, venue HAVING count(*) >= 5
