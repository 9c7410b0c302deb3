SELECT venue AS booktitle, count(_id) AS n_papers
FROM area_rule LEFT JOIN inproceedings ON inproceedings.booktitle = venue
GROUP BY venue
