SELECT _id, 'Unknown' AS area FROM article
