"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Rows can arrive months late and correct earlier ones, so the jobs use no watermarks and never drop
rows. Once all input is processed, each table matches its batch equivalent, regardless of row
order or micro-batch boundaries.
"""
