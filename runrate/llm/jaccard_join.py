"""Group near-duplicate documents with a Jaccard join on word shingles, with no false negatives.

1. Sort shingles in a global order, with known frequent shingles last. Any order gives the same
   result; this one keeps boilerplate out of the prefixes.
2. Apply prefix filtering. Similar sets share at least one prefix shingle, and several if the
   prefixes are slightly extended. Only prefixes are shuffled, and most texts are pruned for
   insufficient overlap.
3. Assign each remaining shingle's posting list to a join bucket (``home``) keyed by one of its
   texts. The posting lists of a near-duplicate group map to the same few buckets, so each text is
   replicated only a few times.
4. Join each bucket with ``skip_join``, splitting large buckets into tiles. Each pair is counted
   exactly once, in the bucket of its first shared shingle.

Shingles are compared by their 59-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    equal_null,
    explode,
    first,
    floor,
    greatest,
    inline,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from runrate.llm.batches import (
    map_groups,
    map_text_batches,
    sizes_to_offsets,
    run_start_mask,
)
from runrate.llm.components import (
    assign_duplicate_groups,
    link_tiles,
    get_join_sides,
    summarize_links,
)
from runrate.llm.expressions import digest, document_text
from runrate.llm.joins import (
    assign_tiles,
    salted_lookup,
    shuffle_partitions,
    restore_columns,
    namespace_columns,
)
from runrate.llm.shingles import SHINGLE_BITS, shingle_sets
from runrate.llm.skip_join import min_required_overlap, find_similar_pairs
from runrate.sources.scratch import materialize

# The global order looks up a shingle's frequency class by its top bits. These limits keep the
# lookup table sparse.
ORDER_BITS = 23
MAX_FREQUENT_SHINGLES = 500_000

# Extend a prefix by one token per this many shingles in the set.
SHINGLES_PER_EXTRA_TOKEN = 20

SHINGLES_PER_SHARD = 2_000_000
SHINGLES_PER_PART = 250_000

ShingleSetBuilder = Callable[[pa.Array], list[np.ndarray]]


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    texts_per_part: int = 256,
) -> DataFrame:
    """Assign each document (``doc_id``, ``text``) to a near-duplicate group.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Adds these columns:

    - ``n_shingles``: the size of the row's shingle set.
    - ``n_links``: the number of other rows linked to this row.
    - ``component_id``: the smallest id in the row's connected component, including its own.
    - ``is_first``: whether the row has that id. If different texts share it, one is chosen.

    Texts with no words are never linked. Duplicate rows are linked like any exact duplicates and
    get identical results. Sharing an id does not link rows. ``component_id`` is null only if every
    id in the component is null.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    keyed = namespace_columns(
        docs,
        doc_id=col("doc_id").cast("long"),
        digest=digest(document_text()),
        text=document_text(),
    )
    profile = materialize(_profile_shingles(keyed, shingle_words))
    contents = materialize(
        profile.groupBy("digest", "n_shingles").agg(
            count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
        )
    )
    classes = docs.sparkSession.sparkContext.broadcast(_frequency_classes(profile))
    build_token_sets = partial(
        _build_sorted_token_sets, width=shingle_words, classes=classes
    )

    prefixes = _find_shared_prefixes(
        keyed, build_token_sets, threshold_fraction, _choose_shard_count(contents)
    )
    row_weight = greatest(col("size") / SHINGLES_PER_PART, lit(1 / texts_per_part))
    tile_assignments = assign_tiles(
        materialize(_assign_join_buckets(materialize(prefixes))),
        "home",
        "handle",
        row_weight,
    )
    digest_lookup = contents.select(
        _routing_key(), col("n_shingles").alias("size"), "digest", "n_rows"
    )
    with_digest = tile_assignments.join(digest_lookup, ["handle", "size"])
    tiles = with_digest.join(
        keyed.groupBy("digest").agg(first("text").alias("text")), "digest"
    )
    join_tile = partial(
        _join_tile, sets_of=build_token_sets, threshold=threshold_fraction
    )
    groups = assign_duplicate_groups(contents, link_tiles(tiles, "home", join_tile))

    has_words = col("n_shingles") > 0
    return restore_columns(
        salted_lookup(keyed, groups, "digest", "doc_id"),
        "n_shingles",
        component_id=when(has_words, col("component_id")).otherwise(col("doc_id")),
        n_links=when(has_words, col("n_links")).otherwise(0),
        is_first=~has_words | (col("leads") & equal_null("doc_id", "component_id")),
    )


def _routing_key() -> Column:
    """Return a text's compact routing key. A collision only sends both texts to extra buckets."""
    return xxhash64("digest").alias("handle")


def _profile_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute ``n_shingles`` per row and count the repeated shingles in each batch slice.

    A slice's counts are stored in the ``repeats`` column of its first row.
    """

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], width)
        shingles = np.sort(np.concatenate(sets))
        repeats = np.unique(shingles[~run_start_mask(shingles)], return_counts=True)
        repeat_counts = pa.StructArray.from_arrays(repeats, ["shingle", "times"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": [len(shingle_set) for shingle_set in sets],
                "repeats": pa.ListArray.from_arrays(
                    [0] + [len(repeat_counts)] * len(sets), repeat_counts
                ),
            }
        )

    schema = "doc_id long, digest binary, n_shingles long"
    repeats_field = "repeats array<struct<shingle long, times long>>"
    return map_text_batches(
        texts.select("doc_id", "digest", "text"),
        profile_batch,
        f"{schema}, {repeats_field}",
    )


def _frequency_classes(profile: DataFrame) -> np.ndarray:
    """Build a lookup table from a shingle's top bits to its frequency class.

    The class is 1 to 15 for known frequent shingles and 0 otherwise. Shingles are binned by the
    log2 of their repeat count, and only the highest bins that together fit within
    ``MAX_FREQUENT_SHINGLES`` are collected to the driver.
    """
    repeated = (
        profile.select(inline("repeats"))
        .groupBy("shingle")
        .agg(floor(log2(F.sum("times"))).alias("magnitude"))
    )
    counts = dict(repeated.groupBy("magnitude").count().collect())
    while sum(counts.values()) > MAX_FREQUENT_SHINGLES:
        del counts[min(counts)]
    frequent = repeated.filter(col("magnitude").isin(list(counts))).toArrow()
    slots = frequent["shingle"].to_numpy() >> (SHINGLE_BITS - ORDER_BITS)
    levels = np.minimum(1 + frequent["magnitude"].to_numpy() // 2, 15)
    classes = np.zeros(2**ORDER_BITS, np.uint8)
    np.maximum.at(classes, slots, levels.astype(np.uint8))
    return classes


def _build_sorted_token_sets(
    texts: pa.Array, width: int, classes: Broadcast
) -> list[np.ndarray]:
    """Return each text's sorted tokens: shingle hashes with the frequency class in the top bits."""
    table = classes.value
    shift = SHINGLE_BITS - ORDER_BITS
    return [
        np.sort(table[shingles >> shift].astype(np.int64) << SHINGLE_BITS | shingles)
        for shingles in shingle_sets(texts, width)
    ]


def _choose_shard_count(contents: DataFrame) -> int:
    n_shingles = contents.agg(F.sum(col("n_shingles") * col("n_rows"))).first()[0] or 0
    return max(4 * shuffle_partitions(contents), n_shingles // SHINGLES_PER_SHARD)


def _find_shared_prefixes(
    texts: DataFrame, sets_of: ShingleSetBuilder, threshold: Fraction, n_shards: int
) -> DataFrame:
    """Return each text's possibly shared prefix ``tokens``, dropping texts with too few to link."""

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.take(np.unique(batch["lot"].to_numpy(), return_index=True)[1])
        handles = rows["handle"].to_numpy()
        salts = rows["lot"].to_numpy()
        sets = sets_of(rows["text"])
        sizes = np.array([len(token_set) for token_set in sets])
        prefix_lengths = (
            sizes
            - min_required_overlap(sizes, threshold)
            + 1
            + sizes // SHINGLES_PER_EXTRA_TOKEN
        )
        prefix_lengths = np.minimum(prefix_lengths, sizes)
        tokens = np.concatenate(
            [
                token_set[:length]
                for token_set, length in zip(sets, prefix_lengths, strict=True)
            ]
        )
        row_idx = np.repeat(np.arange(len(sets)), prefix_lengths)
        # Frequent tokens are assumed shared and need not be co-located, so salt them to avoid skew.
        shards = (
            tokens ^ np.where(tokens >> SHINGLE_BITS, salts[row_idx], 0)
        ) % n_shards
        order = np.argsort(shards, kind="stable")
        row_idx = row_idx[order]
        starts = np.flatnonzero(run_start_mask(shards[order]))
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        postings = {
            "token": tokens[order],
            "handle": handles[row_idx],
            "size": sizes[row_idx],
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in postings.items()
        }
        return pa.record_batch({"shard": shards[order[starts]], **list_columns})

    schema = "shard long, token array<long>, handle array<long>, size array<long>"
    salt = xxhash64("doc_id", "digest").alias("lot")
    posting_batches = map_text_batches(
        texts.select(_routing_key(), salt, "text"), build_postings, schema
    )
    shared = map_groups(
        posting_batches,
        ["shard"],
        _filter_shared_postings,
        "token long, handle long, size long",
    )
    # Each extra token in the shorter of two prefixes raises their required overlap by one.
    min_match_size = f"size * {threshold.numerator} DIV {threshold.denominator}"
    return (
        shared.groupBy("handle", "size")
        .agg(collect_set("token").alias("tokens"))
        .filter(f"size(tokens) > {min_match_size} DIV {SHINGLES_PER_EXTRA_TOKEN}")
    )


def _filter_shared_postings(parcels: pa.Table) -> pa.Table:
    """Keep a shard's postings whose token is frequent or occurs in more than one text's prefix."""
    postings = pa.table(
        {n: pc.list_flatten(parcels[n]) for n in ("token", "handle", "size")}
    )
    order = np.argsort(postings["token"].to_numpy())
    tokens, handles = (postings[name].to_numpy()[order] for name in ("token", "handle"))
    is_list_start = run_start_mask(tokens)
    list_ids = np.cumsum(is_list_start) - 1
    is_shared = tokens[is_list_start] >> SHINGLE_BITS > 0
    is_shared[list_ids[run_start_mask(handles) & ~is_list_start]] = True
    return postings.take(order[is_shared[list_ids]])


def _assign_join_buckets(prefixes: DataFrame) -> DataFrame:
    """Return one row per text and join bucket (``home``), with its ``tokens`` in that bucket."""
    # Key each posting list by the member text that appears in the most lists, so that those
    # lists are co-located in one bucket.
    priority = shiftleft(size("tokens").cast("long"), 40) + shiftrightunsigned(
        "handle", 24
    )
    postings = prefixes.withColumn("appeal", priority).select(
        "handle", "size", "appeal", explode("tokens").alias("token")
    )
    token_buckets = (
        postings.groupBy("token")
        .agg(F.max("appeal").alias("home"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    bucketed = salted_lookup(postings, token_buckets, "token", "handle")
    return bucketed.groupBy("handle", "size", "home").agg(
        collect_list("token").alias("tokens")
    )


def _join_tile(
    tile: pa.Table, sets_of: ShingleSetBuilder, threshold: Fraction
) -> pa.Table:
    tile = tile.sort_by("size")
    sets = sets_of(tile["text"].combine_chunks())
    tokens, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(
        token_ids, sizes_to_offsets([len(token_set) for token_set in sets])[1:-1]
    )
    is_owned = pc.is_in(tokens, pc.list_flatten(tile["tokens"])).to_numpy(
        zero_copy_only=False
    )
    return summarize_links(
        tile,
        *find_similar_pairs(encoded_sets, threshold, is_owned, get_join_sides(tile)),
    )
