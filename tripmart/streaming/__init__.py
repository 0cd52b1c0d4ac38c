"""Structured Streaming jobs over trip files as they land.

Every query keeps its progress and state in a checkpoint folder, so stopping
it and starting it again on the same folder neither loses nor repeats rows.
"""
