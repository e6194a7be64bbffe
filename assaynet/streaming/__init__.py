"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, and returns the started query. Without
an ``interval`` it processes all available data and stops; with one, such as ``"1 minute"``, it runs
on a processing-time trigger. Checkpoints are stored in the output directory, so a restarted job
resumes without losing or duplicating rows.
"""
