"""Group near-duplicate embeddings by cosine similarity.

Random-hyperplane locality-sensitive hashing (LSH) assigns each vector to one bucket per hash table.
Only its 32-byte sketch is shuffled to all of those buckets, and large buckets are split into tiles.
The full vector is sent only to the few tiles where its sketch has a candidate match, for exact
verification. Each pair is counted only in the first table in which it collides.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    when,
)

from runrate.llm.batches import map_batches, get_text_buffers
from runrate.llm.components import (
    assign_duplicate_groups,
    link_tiles,
    get_join_sides,
    summarize_links,
)
from runrate.llm.expressions import digest
from runrate.llm.joins import (
    assign_tiles,
    map_tiles,
    salted_lookup,
    restore_columns,
    namespace_columns,
)
from runrate.llm.sign_hashing import LshTables
from runrate.sources.scratch import materialize

_MATMUL_BATCH_SIZE = 2048


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    vectors_per_part: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each vector (``vec_id``, ``embedding``) to a near-duplicate group.

    Two rows are linked only if their cosine similarity, in double precision, is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall`` regardless
    of dataset size, and more similar pairs with higher probability. Adds these columns:

    - ``n_links``: the number of other rows linked to this row.
    - ``component_id``: the smallest id in the row's connected component, including its own.
    - ``kept``: whether the row has that id.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked.
    Neither are vectors of different dimensions. Duplicate rows are linked like any exact duplicates
    and get identical results. Sharing an id does not link rows. ``component_id`` is null only if
    every id in the component is null.
    """
    embedding = col("embedding")
    keyed = namespace_columns(
        vectors,
        vec_id=col("vec_id").cast("long"),
        digest=digest(
            when(_is_finite_nonzero(embedding), to_json(embedding)).otherwise("")
        ),
        embedding=when(_is_finite_nonzero(embedding), embedding),
    )
    distinct = keyed.groupBy("digest").agg(
        first("embedding").alias("embedding"),
        count("*").alias("n_rows"),
        F.min("vec_id").alias("first_id"),
    )
    # The handle is a surrogate key, shorter than the digest. Materialize it before use so that
    # it is stable across task retries.
    contents = materialize(distinct.withColumn("handle", monotonically_increasing_id()))
    valid_vectors = contents.filter(embedding.isNotNull()).drop("first_id")
    tables = LshTables(valid_vectors.count(), threshold, recall, seed)

    tile_assignments = assign_tiles(
        _assign_lsh_buckets(valid_vectors, tables),
        "bucket",
        "handle",
        lit(1 / vectors_per_part),
    )
    filter_tile = partial(_filter_tile_candidates, tables=tables)
    candidates = materialize(
        map_tiles(
            tile_assignments, "bucket", filter_tile, tile_assignments.schema.toDDL()
        )
    )
    verify_tile = partial(_verify_tile_candidates, tables=tables, threshold=threshold)
    summaries = link_tiles(
        candidates.join(valid_vectors, "handle"), "bucket", verify_tile
    )
    groups = assign_duplicate_groups(
        contents.withColumn("usable", embedding.isNotNull()).drop(
            "embedding", "handle"
        ),
        summaries,
    )

    component_id = when(col("usable"), col("component_id")).otherwise(col("vec_id"))
    return restore_columns(
        salted_lookup(keyed, groups, "digest", "vec_id"),
        n_links=when(col("usable"), col("n_links")).otherwise(0),
        component_id=component_id,
        kept=equal_null("vec_id", component_id),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so squaring can't overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _assign_lsh_buckets(vectors: DataFrame, tables: LshTables) -> DataFrame:
    """Return one row (``handle``, ``sketch``, ``bucket``) per vector and hash table."""
    schema = "handle long, width int, sketch binary, codes array<long>"
    hash_vectors = partial(_hash_vectors, tables=tables)
    hashed = materialize(
        map_batches(vectors.select("handle", "embedding"), hash_vectors, schema)
    )
    per_table = hashed.select("*", posexplode("codes").alias("table", "code"))
    return per_table.select(
        "handle", "sketch", struct("width", "table", "code").alias("bucket")
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], tables: LshTables
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims).to_pylist():
            planes = tables.hyperplanes(dim)
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _MATMUL_BATCH_SIZE):
                rows = same_dim_rows.slice(start, _MATMUL_BATCH_SIZE)
                sign_bits = _rescale_vectors(rows["embedding"]) @ planes > 0
                yield pa.record_batch(
                    {
                        "handle": rows["handle"],
                        "width": np.full(len(rows), dim, np.int32),
                        "sketch": [
                            sketch.tobytes()
                            for sketch in np.packbits(sign_bits, axis=1)
                        ],
                        "codes": list(tables.codes(sign_bits)),
                    }
                )


def _find_candidate_pairs(
    tile: pa.Table, tables: LshTables
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs with similar sketches that did not collide in an earlier table."""
    data, _ = get_text_buffers(tile["sketch"].combine_chunks())
    sketches = data.reshape(len(tile), -1)
    sides = get_join_sides(tile)
    a, b = np.nonzero(tables.are_close(sketches) & (sides[:, None] < sides))
    return tables.unmet_before(tile["bucket"][0]["table"].as_py(), sketches, a, b)


def _filter_tile_candidates(tile: pa.Table, tables: LshTables) -> pa.Table:
    n_candidates = np.bincount(np.concatenate(_find_candidate_pairs(tile, tables)))
    return tile.take(np.flatnonzero(n_candidates))


def _verify_tile_candidates(
    tile: pa.Table, tables: LshTables, threshold: float
) -> pa.Table:
    vectors, (a, b) = _rescale_vectors(tile["embedding"]), _find_candidate_pairs(
        tile, tables
    )
    norms = np.linalg.norm(vectors, axis=1)
    is_link = (vectors @ vectors.T)[a, b] / (norms[a] * norms[b]) >= threshold
    return summarize_links(tile, a[is_link], b[is_link])
