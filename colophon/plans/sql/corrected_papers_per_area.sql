SELECT area, count(_id) AS n_papers FROM all_areas LEFT JOIN corrected USING (area) GROUP BY area
