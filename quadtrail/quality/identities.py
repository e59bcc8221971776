"""Identity resolution for student IDs that share email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from quadtrail.functions.text import normalize_text
from quadtrail.operators.graph import connected_components
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def cluster_student_ids(
    activities: DataFrame, max_ids_per_email: int = 10
) -> DataFrame:
    """Cluster student IDs that are connected, directly or transitively, by shared emails.

    An email used by more than `max_ids_per_email` IDs is treated as a shared mailbox and ignored. Each ID
    is linked only to its email's smallest ID, which gives the same connected components as linking all pairs.
    """
    id_emails = activities.filter("student_id IS NOT NULL").select(
        "student_id", normalize_text("email").alias("email")
    )
    id_emails = materialize(id_emails.distinct())
    eligible_emails = materialize(
        id_emails.filter("email != ''")
        .groupBy("email")
        .agg(F.min("student_id").alias("first_id"), count("*").alias("ids"))
        .filter(col("ids") <= max_ids_per_email)
    )
    edges = skew_safe_join(
        id_emails, eligible_emails.filter("ids > 1"), ["email"]
    ).select("student_id", "first_id")

    # Attribute each email to its smallest ID so that it is counted only once per cluster.
    member_dfs = [
        id_emails.select("student_id"),
        eligible_emails.selectExpr("first_id AS student_id", "email"),
        connected_components(edges).withColumnRenamed("node", "student_id"),
    ]
    members = materialize(
        union_by_name(member_dfs)
        .groupBy("student_id")
        .agg(
            coalesce(F.max("component"), "student_id").alias("component"),
            count("email").alias("emails"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("student_id").alias("cluster_id"),
        count("*").alias("id_count"),
        F.sum("emails").alias("email_count"),
    )
    return skew_safe_join(members, clusters, ["component"]).drop("component", "emails")
