SELECT author, n_journal FROM kind_totals
WHERE author IN (SELECT author FROM credits WHERE area = 'Database')
