"""Graph jobs on the co-author network, where an edge connects two authors who share a paper."""
