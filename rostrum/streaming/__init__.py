"""Streaming jobs that consume the change feed of new, corrected and withdrawn speeches.

Each job stores its checkpoint and tables in one directory and resumes from there. A run processes the
available deliveries in bounded micro-batches and returns the current state of the table.
"""
