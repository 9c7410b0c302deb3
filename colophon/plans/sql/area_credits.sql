SELECT _id, author, area, decade FROM credits WHERE area <> 'Unknown' AND decade IS NOT NULL
