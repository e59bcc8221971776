"""Event attendance rankings and frequent itemset mining of co-attended events."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, product, size

from quadtrail.functions.text import normalize_text
from quadtrail.functions.times import to_calendar_date
from quadtrail.operators.columns import with_column_evaluated_once
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import top_per_key
from quadtrail.sources.scratch import keeps_only_result, materialize


def get_titled_checkins(activities: DataFrame) -> DataFrame:
    """Return check-ins with a student ID and a non-empty `event_title` (the normalized event name)."""
    checkins = activities.filter("event_type = 'Events' AND student_id IS NOT NULL")
    return with_column_evaluated_once(
        checkins, "event_title", normalize_text("events_name")
    ).filter("event_title != ''")


@keeps_only_result
def rank_top_events(enrolled: DataFrame, count: int = 10) -> DataFrame:
    """Return each term's top events by attendance, with the number of students attending on their first event day."""
    visits = get_titled_checkins(enrolled).select(
        "student_id",
        "term",
        "event_title",
        to_calendar_date("activity_time").alias("day"),
    )
    visits = materialize(visits.distinct())
    first_days = visits.groupBy("student_id").agg(F.min("day").alias("first_day"))
    event_stats = (
        skew_safe_join(visits, first_days, ["student_id"])
        .groupBy("term", "event_title")
        .agg(
            expr("count(DISTINCT student_id) AS students"),
            expr("count(DISTINCT day) AS days_held"),
            expr("count_if(day = first_day) AS newcomers"),
        )
    )
    top_events = top_per_key(
        event_stats, ["term"], [desc("students"), "event_title"], count, "event_rank"
    )
    return top_events.select(
        "term", "event_rank", "event_title", "students", "days_held", "newcomers"
    )


@keeps_only_result
def find_frequent_event_sets(
    activities: DataFrame,
    min_students: int = 5,
    min_support: float = 0.01,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more co-attended event titles, with exact support and lift.

    Each basket holds a student's frequent titles in ascending order, so its subsequences are its subsets.
    PrefixSpan is used instead of FP-growth because it can cap pattern length at `max_size`, which
    prevents a combinatorial explosion when a few students attend every event.
    """
    attendance = materialize(
        get_titled_checkins(activities).select("student_id", "event_title").distinct()
    )
    total_students = attendance.select("student_id").distinct().count()
    min_count = max(
        min_students, math.ceil(Fraction(str(min_support)) * total_students), 1
    )
    frequent_titles = (
        attendance.groupBy("event_title")
        .agg(F.count("*").alias("attendees"))
        .filter(col("attendees") >= min_count)
    )
    frequent_titles = materialize(frequent_titles)

    baskets = skew_safe_join(
        attendance, frequent_titles, ["event_title"], "left_semi"
    ).groupBy("student_id")
    baskets = baskets.agg(
        expr(
            "transform(sort_array(collect_list(event_title)), title -> array(title)) AS sequence"
        )
    )
    baskets = materialize(baskets)
    # PrefixSpan uses ceil(minSupport * basket count) as its threshold; subtract 0.5 to absorb floating-point error.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        maxPatternLength=max_size,
    )
    itemsets = prefix_span.findFrequentSequentialPatterns(baskets).selectExpr(
        "flatten(sequence) AS titles", "freq AS students"
    )

    exploded_itemsets = itemsets.filter("size(titles) > 1").withColumn(
        "event_title", explode("titles")
    )
    support = col("students") / total_students
    return (
        skew_safe_join(exploded_itemsets, frequent_titles, ["event_title"])
        .groupBy("titles", "students")
        .agg(product(col("attendees") / total_students).alias("by_chance"))
        .select(
            "titles",
            size("titles").alias("set_size"),
            "students",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
