"""Colophon: bibliography analytics on Apache Spark."""
