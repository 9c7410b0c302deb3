SELECT kind, _id, year, author_list, venue, title, area FROM papers
