SELECT a.area, author, count(*) AS n_papers, sum(1 / list_unique(authors)) AS credit
FROM authorships a JOIN papers USING (kind, _id)
WHERE kind = 'inproceedings'
GROUP BY ALL
