"""Student engagement timelines and reports for a career office, built on PySpark."""

from quadtrail.campus import Campus

__all__ = ["Campus"]
