SELECT kind, _id, yr, decade, venue, area, title,
    coalesce(list_count(authors), 0)::INTEGER AS n_credits
FROM papers
