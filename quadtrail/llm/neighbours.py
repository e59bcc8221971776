"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Every vector is assigned to a cell, and the cells are packed into blocks of bounded size; a large
cell spans several. Each query probes its nearest cells and is routed to their blocks, where the
entries of those cells are reranked by exact inner product. The number of cells to probe depends
on the data, so it is calibrated by first running a brute-force search for a sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    expr,
    forall,
    lit,
    xxhash64,
)

from quadtrail.llm.batches import positions_in_runs, iter_run_bounds
from quadtrail.llm.multi_index import MultiIndex
from quadtrail.operators.joins import skew_safe_join
from quadtrail.operators.ranking import top_per_key
from quadtrail.sources.scratch import keeps_only_result, materialize

_SCORED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
)
_SCORED_DDL = "query_id long, vec_id long, cell long, score double"
_RESULT_DDL = "query_id long, rank int, vec_id long, score double"
_QUERY_BATCH_SIZE = 128
_MAX_ROUTING_TASKS = 2**16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for training and searching the index.

    Queries probe as many cells as a sample of `calibration_queries` needs to reach the target
    `recall`. The codebooks are trained on at most `training_rows` vectors, and sized for
    `rows_per_cell`, up to `max_centroids` each. These three limits also bound all data that is
    collected or broadcast. A task reranks about `block_rows` entries for `block_queries` queries.
    """

    recall: float = 0.96
    calibration_queries: int = 256
    training_rows: int = 2**15
    rows_per_cell: int = 16
    max_centroids: int = 1024
    block_rows: int = 4096
    block_queries: int = 2048


@keeps_only_result
def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product in double precision, ties are broken by the smaller ID, and a query never matches its own
    ID. If there are fewer than `count` candidates, all are returned. A row is excluded if its ID is
    null, or if its vector is null, is all zeros, has a null or non-finite component, or doesn't have
    the most common dimension in `vectors`. Rows are deduplicated by ID, keeping the minimum vector.
    If either input is empty after filtering, so is the result.
    """
    vectors, queries = (
        materialize(filter_valid_vectors(df)) for df in (vectors, queries)
    )
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    vectors, queries = (
        df.filter(F.size("embedding") == dimension) for df in (vectors, queries)
    )
    num_queries = queries.count()
    calibration_sample = _sample_by_hash(
        queries, num_queries, settings.calibration_queries
    )
    if not len(calibration_sample):
        return vectors.sparkSession.createDataFrame([], _RESULT_DDL)

    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / settings.rows_per_cell)),
        settings.max_centroids,
    )
    index = MultiIndex(
        _to_embedding_matrix(
            _sample_by_hash(vectors, num_vectors, settings.training_rows)
        ),
        num_centroids,
    )
    entries = materialize(_assign_cells(vectors, index))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        cell_counts["cell"], cell_counts["count"], index.cell_count
    ).astype(np.int64)
    probe_count = _calibrate_probe_count(
        entries, calibration_sample, index, count, settings.recall
    )
    # Queries are small but slow to route, so size the partitions by row count rather than bytes.
    queries = queries.repartition(
        min(math.ceil(num_queries / _QUERY_BATCH_SIZE), _MAX_ROUTING_TASKS), "vec_id"
    )
    probes = materialize(
        _build_probes(
            queries, index, cell_sizes, probe_count, count, settings.block_rows
        )
    )
    scored_df = _rerank(
        _assign_blocks(entries, cell_sizes, settings.block_rows),
        probes,
        count,
        settings.block_queries,
    )
    return _top_k_per_query(scored_df, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the `vec_id` and `embedding` of the rows that are valid for search, deduplicated by ID."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_by_hash(df: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Collect the `sample_size` rows with the smallest ID hashes, prefiltering so that each task sends few rows."""
    id_hash = xxhash64("vec_id")
    prefiltered_df = df.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * sample_size + 32) / max(total_rows, 1)
    )
    return prefiltered_df.orderBy(id_hash).limit(sample_size).toArrow()


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _top_k_per_query(scored_df: DataFrame, count: int) -> DataFrame:
    return top_per_key(
        scored_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )


def _assign_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(index.cells(_to_embedding_matrix(batch)))
            )

    return vectors.mapInArrow(
        quantise, vectors.withColumn("cell", lit(0).cast("long")).schema.toNullable()
    )


def _calibrate_probe_count(
    entries: DataFrame, queries: pa.Table, index: MultiIndex, count: int, recall: float
) -> int:
    """Return the number of cells that a bounded sample of queries must probe to reach the target `recall`."""

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _select_top_entries(
                queries,
                batch,
                _to_embedding_matrix(queries) @ _to_embedding_matrix(batch).T,
                count,
            )

    ground_truth = _top_k_per_query(
        entries.mapInArrow(search_brute_force, _SCORED_DDL), count
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    neighbour_cells = ground_truth["cell"].to_numpy()
    probe_ranks = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_embedding_matrix(queries)
    ):
        target_cells = neighbour_cells[query_ids == query_id].tolist()
        remaining_cells, rank_by_cell = set(target_cells), {}
        for rank, cell in enumerate(index.traverse(query), 1):
            if not remaining_cells:
                break
            if cell in remaining_cells:
                remaining_cells.remove(cell)
                rank_by_cell[cell] = rank
        probe_ranks += [rank_by_cell[cell] for cell in target_cells]
    return int(np.quantile(probe_ranks, recall, method="higher")) if probe_ranks else 1


def _assign_blocks(
    entries: DataFrame, cell_sizes: np.ndarray, block_rows: int
) -> DataFrame:
    """Give the cells contiguous offset ranges, hash each entry to an offset in its cell, and split into blocks."""
    layout = pa.table(
        {
            "cell": np.arange(len(cell_sizes)),
            "start": np.cumsum(cell_sizes) - cell_sizes,
            "size": cell_sizes,
        }
    )
    entries_with_layout = entries.join(
        broadcast(entries.sparkSession.createDataFrame(layout)), "cell"
    )
    return entries_with_layout.selectExpr(
        f"(start + pmod(xxhash64(vec_id), size)) DIV {block_rows} AS block",
        *entries.columns,
    )


def _build_probes(
    queries: DataFrame,
    index: MultiIndex,
    cell_sizes: np.ndarray,
    probe_count: int,
    count: int,
    block_rows: int,
) -> DataFrame:
    """Return one row per query and target `block`, with the `cells` to probe in that block."""
    end_offsets = np.cumsum(cell_sizes)
    first_block = (end_offsets - cell_sizes) // block_rows
    last_block = (end_offsets - 1) // block_rows
    schema = queries.selectExpr(
        "*", "0L AS block", "array(0) AS cells"
    ).schema.toNullable()

    def route_query(
        query: np.ndarray, cell_spans: list[tuple[int, int, int]]
    ) -> dict[int, list[int]]:
        cells_by_block, num_candidates = {}, 0
        for num_probed, cell in enumerate(index.traverse(query)):
            if num_probed >= probe_count and num_candidates > count:
                break
            size, first, last = cell_spans[cell]
            num_candidates += size
            for block in range(first, last + 1) if size else ():
                cells_by_block.setdefault(block, []).append(cell)
        return cells_by_block

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_spans = list(
            zip(cell_sizes.tolist(), first_block.tolist(), last_block.tolist())
        )
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                routes = (
                    route_query(query, cell_spans).items()
                    for query in _to_embedding_matrix(query_batch)
                )
                row_indices, blocks, cells = zip(
                    *(
                        (row_idx, *probe)
                        for row_idx, route in enumerate(routes)
                        for probe in route
                    )
                )
                probe_batch = query_batch.take(list(row_indices)).append_column(
                    "block", pa.array(blocks, pa.int64())
                )
                yield probe_batch.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

    return queries.mapInArrow(route_batches, schema)


def _rerank(
    entries: DataFrame, probes: DataFrame, count: int, block_queries: int
) -> DataFrame:
    """Return each block's top entries for each of its probes. Hot blocks are salted and replicated across tasks."""
    replica_counts = materialize(
        probes.groupBy("block").agg(ceil(F.count("*") / block_queries).alias("copies"))
    )
    salted_probes = skew_safe_join(probes, replica_counts, ["block"]).withColumn(
        "copy", expr("pmod(xxhash64(vec_id), copies)")
    )
    replicated_entries = entries.join(replica_counts, "block").withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    )
    probes_by_task, entries_by_task = (
        df.drop("copies").groupBy("block", "copy")
        for df in (salted_probes, replicated_entries)
    )

    def score_block(block_probes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block):
            return _SCORED_SCHEMA.empty_table()
        block = block.sort_by("cell")
        batches = block_probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        top_entries = [
            _select_top_entries(batch, block, _score_probed_cells(batch, block), count)
            for batch in batches
            if len(batch)
        ]
        return pa.Table.from_batches(top_entries, _SCORED_SCHEMA)

    return probes_by_task.cogroup(entries_by_task).applyInArrow(
        score_block, _SCORED_DDL
    )


def _score_probed_cells(probes: pa.RecordBatch, block: pa.Table) -> np.ndarray:
    """Return the inner products of each probe with the entries in its cells, and -inf for all other entries."""
    queries = _to_embedding_matrix(probes)
    vectors = _to_embedding_matrix(block)
    cells = block["cell"].to_numpy()
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    query_idx = pc.list_parent_indices(probes["cells"]).to_numpy()
    cell_order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[cell_order]
    query_idx = query_idx[cell_order]
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for start, end in iter_run_bounds(probed_cells):
        cell_start, cell_end = np.searchsorted(
            cells, [probed_cells[start], probed_cells[start] + 1]
        )
        scores[query_idx[start:end], cell_start:cell_end] = (
            queries[query_idx[start:end]] @ vectors[cell_start:cell_end].T
        )
    return scores


def _select_top_entries(
    query_rows: pa.Table | pa.RecordBatch,
    entries: pa.Table | pa.RecordBatch,
    approx_scores: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Return each query's top `count` entries, given `approx_scores` from a matrix product.

    The rounding error of a matrix product varies by position, which would break ties arbitrarily. So
    every entry within rounding error of the top entries is rescored with a left-to-right sum.
    """
    queries = _to_embedding_matrix(query_rows)
    vectors = _to_embedding_matrix(entries)
    query_ids = query_rows["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    k = min(count, len(entry_ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance
    query_idx, entry_idx = np.nonzero(
        (approx_scores >= threshold[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for query_component, entry_component in zip(queries.T, vectors.T):
        scores += query_component[query_idx] * entry_component[entry_idx]
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    top_k = order[positions_in_runs(query_idx[order]) < count]
    return pa.record_batch(
        [
            query_ids[query_idx[top_k]],
            entry_ids[entry_idx[top_k]],
            cells[entry_idx[top_k]],
            scores[top_k],
        ],
        schema=_SCORED_SCHEMA,
    )
