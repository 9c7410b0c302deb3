SELECT bins.kind, bin_start, count(_id) AS n_papers
FROM (SELECT kind, unnest(range(1950, 2020, 5))::INTEGER AS bin_start FROM kinds) bins
LEFT JOIN papers ON papers.kind = bins.kind AND yr BETWEEN bin_start AND bin_start + 4
GROUP BY ALL
