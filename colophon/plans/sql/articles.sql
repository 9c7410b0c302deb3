SELECT _id, year, author_list, venue AS journal, title, page_range
FROM papers WHERE kind = 'article'
