"""Structured Streaming jobs that incrementally update stored results as files arrive.

Rows can arrive out of order and years late, so the jobs use no watermarks and never drop late data.
"""
