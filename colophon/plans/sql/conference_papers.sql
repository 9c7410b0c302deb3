SELECT _id, year, author_list, venue AS booktitle, title, page_range
FROM papers WHERE kind = 'inproceedings'
