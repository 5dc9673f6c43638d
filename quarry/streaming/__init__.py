"""Structured Streaming jobs over tables read as streams.

Every job keeps its progress (source offsets and operator state) in a
checkpoint folder and writes through a replay-safe sink, so a stopped job
restarted on the same checkpoint neither loses nor double counts a row.
"""
