SELECT kind, _id, yr, venue, title, author_list
FROM papers WHERE yr BETWEEN 2010 AND 2019 AND len(authors) > 1
