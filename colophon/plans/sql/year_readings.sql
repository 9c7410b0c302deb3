SELECT year, count(*) AS n_papers, yr FROM papers GROUP BY ALL
