SELECT *, n_journal > n_conf AS journal_heavy FROM kind_totals
