SELECT yr, count(*) FILTER (kind = 'article') AS n_journal,
    count(*) FILTER (kind = 'inproceedings') AS n_conf
FROM papers WHERE decade IS NOT NULL GROUP BY yr
