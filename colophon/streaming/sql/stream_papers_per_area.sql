SELECT area, count(_id) AS n_papers FROM all_areas LEFT JOIN merged USING (area) GROUP BY area
