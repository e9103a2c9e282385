"""Structured Streaming jobs.

Each call processes the data that arrived since the previous run and returns; run it on a schedule.
Each job checkpoints to its own directory, so it resumes after any interruption without losing or
duplicating results. Arbitrarily late data is accepted and no logic depends on processing time, so
state never expires: the state store holds keys, and full rows that may be needed again are stored
in a Parquet journal. A run with no new input does not write any table.
"""
