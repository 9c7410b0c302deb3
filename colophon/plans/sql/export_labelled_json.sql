SELECT _id, year, author_list, len(authors)::INTEGER AS n_entries, venue AS booktitle, title,
    page_range, area
FROM papers WHERE kind = 'inproceedings'
