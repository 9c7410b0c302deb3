SELECT kind, _id, year, author_list, venue, title, area
FROM papers WHERE kind = 'inproceedings' AND venue IN ('STOC', 'FOCS', 'SODA', 'ICALP')
