"""Streaming jobs that incrementally update tables from the change logs.

Each call processes the available data and returns. When called again with the same output folder,
by a scheduler or after a failure, a job resumes from its checkpoint. No job uses a watermark,
because late rows must be processed no matter how late they arrive.
"""
