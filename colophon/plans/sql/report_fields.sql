SELECT _id, author_list, area, year FROM papers WHERE kind = 'inproceedings'
