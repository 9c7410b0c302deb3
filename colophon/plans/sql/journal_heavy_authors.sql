SELECT count(*) AS n_authors FROM kind_totals WHERE n_journal > n_conf
