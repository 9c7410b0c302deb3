SELECT _id, author FROM credits WHERE kind = 'inproceedings'
