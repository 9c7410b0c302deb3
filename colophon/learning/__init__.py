"""Machine learning jobs for areas, topics, venues, collaborators and author identities."""
