SELECT kind, _id, yr, decade FROM papers
