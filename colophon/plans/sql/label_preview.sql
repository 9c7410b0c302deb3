SELECT _id, year, author_list, venue AS booktitle, title, page_range, area
FROM papers WHERE kind = 'inproceedings'
