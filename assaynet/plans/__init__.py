"""Batch jobs that connect operators to their inputs and an output directory.

Each job writes to fixed paths under its output path and overwrites them on a rerun. Overwritten
tables are archived in a sibling ``_superseded`` directory rather than deleted.
"""
