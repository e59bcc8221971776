"""Queries that update the incremental tables from a directory of input tables.

Tables are stored under `output_dir`, or in scratch space if it is not set. Reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrail.campus import Campus
from quadtrail.functions.terms import FALL, SUMMER, WINTER, term_code
from quadtrail.incremental.merged_timeline import MergedTimeline
from quadtrail.incremental.student_records import CURRENT_COLUMNS, StudentRecords
