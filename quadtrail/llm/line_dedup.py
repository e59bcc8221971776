"""Boilerplate removal by line-level deduplication across documents. Uses only built-in functions.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A to Z lowercased.
Keys are stored as 128-bit hashes. Their document frequencies are kept in LSM-style sorted runs, so
a corpus can be counted incrementally, and a new crawl added later without recounting earlier ones.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    md5,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from quadtrail.functions.quoting import quote_literal
from quadtrail.llm.columns import (
    ASCII_WHITESPACE,
    content_key,
    bind_once,
    split_lines,
    lower_ascii,
    pack,
    unpack,
    text_or_empty,
)
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.reshape import union_by_name
from quadtrail.sources.scratch import keeps_only_result, materialize, temporary_folder
from quadtrail.sources.stored import StoredTable

_RUN_SCHEMA = StructType().add("key", BinaryType()).add("documents", LongType())


class LineRuns(StoredTable):
    """Stores the document frequency of each line key, counted until the key is known to be frequent.

    A run is a table of keys and counts, bucketed and sorted by key, so runs are joined and merged
    without a shuffle. Each batch adds a run at level 0, and `fanout` runs of one level are compacted
    into one run of the next: n batches leave O(log n) runs and rewrite a key O(log n) times.
    The first batch fixes the threshold and the bucket count (the session's shuffle partition count).
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fanout: int = 3
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")
        super().__init__(spark, path)
        metadata = self.current().notes
        if metadata.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"the runs at {path} were counted for a threshold of {metadata['min_documents']}"
            )
        self.min_documents = min_documents
        self.fanout = fanout
        self.buckets = metadata.get("buckets") or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def levels(self) -> list[int]:
        """Return the compaction level of each run, oldest first."""
        return self.current().notes.get("levels", [])

    def add(self, hashed_df: DataFrame, batch_id: int) -> None:
        """Count a batch of `hash_lines` rows. Batch IDs must increase; a batch already added is skipped."""
        version = self.current()
        if batch_id <= version.notes.get("batch", -1):
            return
        # `array_distinct` takes linear time for strings, but quadratic time for binary values.
        doc_keys = hashed_df.selectExpr(
            "explode(array_distinct(transform(keys, key -> hex(key)))) AS key"
        ).dropna()
        counts = doc_keys.groupBy(unhex("key").alias("key")).agg(
            count("*").alias("documents")
        )
        for folder in version.folders:
            already_frequent = self._run(folder).filter(
                col("documents") >= self.min_documents
            )
            counts = counts.join(already_frequent.hint("merge"), "key", "left_anti")
        metadata = {
            "batch": batch_id,
            "min_documents": self.min_documents,
            "buckets": self.buckets,
        }
        self.publish(
            [*version.folders, self.stage(counts)],
            _RUN_SCHEMA,
            levels=[*self.levels(), 0],
            **metadata,
        )
        self._compact()

    def frequent_keys(self) -> DataFrame:
        """Return the `key` of every line found in at least `min_documents` documents across all batches."""
        return self.read().filter(col("documents") >= self.min_documents).select("key")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines like `drop_frequent_lines`, using the counts of the batches added so far."""
        return _remove_lines(
            docs, _find_frequent_line_positions(hash_lines(docs), self)
        )

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given runs and merge them into one count per key."""
        # The filter drops no rows. Without it, Spark 4.1 unions bare columnar scans without aligning their buckets.
        counts = union_by_name(
            self._run(folder).filter("documents > 0") for folder in folders
        )
        return counts.groupBy("key").agg(F.sum("documents").alias("documents"))

    def _compact(self) -> None:
        while (levels := self.levels()).count(levels[-1]) >= self.fanout:
            folders = self.current().folders
            start = levels.index(levels[-1])
            merged_folder = self.stage(self.read_folders(folders[start:], _RUN_SCHEMA))
            self.publish(
                [*folders[:start], merged_folder],
                _RUN_SCHEMA,
                levels=[*levels[:start], levels[-1] + 1],
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write a run via the catalog, as bucketing requires. The table is external, so dropping it keeps the files."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            df.repartition(self.buckets, "key")
            .write.bucketBy(self.buckets, "key")
            .sortBy("key")
        )
        writer.saveAsTable(table_name, "parquet", path=folder)
        self.spark.sql(f"DROP TABLE {table_name}")

    def _run(self, folder: str) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA.toDDL()}) USING parquet CLUSTERED BY (key) SORTED BY (key) "
            f"INTO {self.buckets} BUCKETS LOCATION {quote_literal(f'{self.path}/{folder}')}"
        )
        run_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return run_df


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, num_batches: int = 4
) -> DataFrame:
    """Remove from every document all lines whose key occurs in at least `min_documents` documents.

    Returns all columns, with the remaining lines as `text`, plus `n_lines` and `n_dropped`, which
    overwrite existing columns of those names. The corpus is counted in `num_batches` batches, which
    doesn't affect the result. Blank lines are always kept. A null or empty text counts as one empty
    line and is returned unchanged; a text with every line removed becomes empty. Each row counts as
    a document, even if it is a duplicate or has a null `doc_id`. The cost per text is linear in its
    length, and empty input gives empty output.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    return _remove_lines(docs, _count_in_batches(docs, min_documents, num_batches))


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's content key (`identity`) and ordered line hashes (`keys`), null for blank lines."""

    def hash_line(line: Column) -> Column:
        return bind_once(
            btrim(line, lit(ASCII_WHITESPACE)),
            lambda key: when(key != "", unhex(md5(lower_ascii(key)))),
        )

    return docs.select(
        content_key("text").alias("identity"),
        transform(split_lines(text_or_empty()), hash_line).alias("keys"),
    )


@keeps_only_result
def _count_in_batches(
    docs: DataFrame, min_documents: int, num_batches: int
) -> DataFrame:
    spark = docs.sparkSession
    hashed_df = hash_lines(docs).withColumn(
        "batch", pmod(F.hash("identity"), lit(num_batches))
    )
    hashed_df = materialize(hashed_df, partition_by=["batch"])
    line_runs = LineRuns(spark, temporary_folder(spark, "line-runs"), min_documents)
    for batch_id in range(num_batches):
        line_runs.add(hashed_df.filter(col("batch") == batch_id), batch_id)
    return _find_frequent_line_positions(hashed_df, line_runs)


def _find_frequent_line_positions(
    hashed_df: DataFrame, line_runs: LineRuns
) -> DataFrame:
    """Return the positions (`places`) of the frequent lines in each document that has any."""
    line_keys = hashed_df.selectExpr(
        "identity", "posexplode(keys) AS (place, key)"
    ).filter("key IS NOT NULL")
    frequent_lines = skew_safe_join(
        line_keys, materialize(line_runs.frequent_keys()), ["key"], "left_semi"
    )
    return frequent_lines.groupBy("identity").agg(collect_set("place").alias("places"))


def _remove_lines(docs: DataFrame, positions_df: DataFrame) -> DataFrame:
    def concat_kept_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), "places")
        return concat_ws("\n", transform(kept_positions, lambda pos: lines[pos]))

    text = col("row.text")
    return unpack(
        pack(docs, identity=content_key("text")).join(positions_df, "identity", "left"),
        text=when(col("places").isNull(), text).otherwise(
            bind_once(split_lines(text), concat_kept_lines)
        ),
        n_lines=coalesce(array_size(split_lines(text)), lit(1)).cast("long"),
        n_dropped=coalesce(array_size("places"), lit(0)).cast("long"),
    )
