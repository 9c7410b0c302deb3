SELECT _id, year, author_list, venue AS booktitle, title, page_range, 'Unknown' AS area
FROM papers WHERE kind = 'inproceedings'
