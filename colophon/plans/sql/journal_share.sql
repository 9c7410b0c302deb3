SELECT author, n_journal / (n_journal + n_conf) AS journal_share FROM kind_totals
