SELECT * FROM kind_totals WHERE n_journal > n_conf
