SELECT booktitle, count(*) AS n_papers, area FROM labelled GROUP BY ALL
