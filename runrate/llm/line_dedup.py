"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Each document containing a rare line is paired with the earliest document containing that line.
Each pair is aligned by patience diff on its line hashes, including moved and repeated passages,
and the aligned blocks are removed from the later document.

Very frequent lines don't indicate which documents overlap, and pairing on them would skew the pairs
toward a single document. They are marked without a diff, which also removes boilerplate and large
duplicate clusters. The earliest document containing a line always keeps it, rare or not.
"""

import string
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from runrate.llm.batches import make_arrow_udf
from runrate.llm.expressions import WORD_PATTERN
from runrate.llm.joins import salted_lookup, restore_columns, namespace_columns
from runrate.llm.patience import find_common_blocks
from runrate.operators.relational import lookup_join, union_all
from runrate.sources.scratch import materialize

_MATCH = pa.struct(
    {
        "start": pa.int32(),
        "size": pa.int32(),
        "their_start": pa.int32(),
        "in_order": pa.bool_(),
    }
)
_MATCHES_TYPE = "array<struct<start int, size int, their_start int, in_order boolean>>"
_BLOCK = pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()})
_EDIT = pa.struct({"text": pa.string(), "blocks": pa.list_(_BLOCK)})
_EDIT_TYPE = "struct<text string, blocks array<struct<first_line int, n_lines int>>>"


def dedup_lines(
    docs: DataFrame, max_rare_count: int = 100, min_block_chars: int = 20
) -> DataFrame:
    """Remove blocks from each document (``doc_id``, ``text``) that appear in an earlier document.

    Lines are split on line feeds and must match exactly, but may be moved or repeated. A block is
    removed if it has at least ``min_block_chars`` characters or is the whole document, so short
    coincidental matches are kept. So are lines that repeat only within their document. A line is
    rare if it occurs at most ``max_rare_count`` times in the corpus. That threshold affects which
    pairs are aligned, not what is removed.

    ``text`` is replaced by the deduplicated text. ``removed_blocks`` lists the zero-based
    ``first_line`` and the ``n_lines`` of each removed block, and ``n_removed_lines`` is their total.
    ``aligned_blocks`` lists the diff matches of any size: ``first_line`` and ``n_lines``, the
    ``source_id`` and ``source_line`` in the earlier document, and ``in_order``, which is false for
    moved or repeated blocks.

    Documents are ordered by id, nulls last, with ties broken by text hash. Duplicate rows count as
    one document and get the same result. Null and blank texts are unchanged.
    """
    spark = docs.sparkSession
    line_hashes = transform(split("text", "\n"), _line_hash)
    hashed_docs = materialize(
        docs.select(
            _document_order_key().alias("doc"), line_hashes.alias("lines")
        ).distinct()
    )
    duplicate_lines = materialize(_find_duplicate_lines(hashed_docs))

    is_rare = col("n_rows") <= max_rare_count
    aligned_blocks = _find_aligned_blocks(
        _find_candidate_pairs(duplicate_lines.filter(is_rare)), hashed_docs
    )
    frequent_lines = duplicate_lines.filter(~is_rare).select(
        "doc", array("at").alias("places")
    )
    duplicates_by_doc = (
        union_all([aligned_blocks, frequent_lines])
        .groupBy("doc")
        .agg(
            flatten(collect_list("places")).alias("marked"),
            sort_array(collect_list("block")).alias("aligned"),
        )
    )

    def dedup_batch(texts: pa.Array, marked_positions: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), marked_positions.to_pylist(), strict=True)
        edits = [
            _delete_blocks(*row, min_block_chars) if row[0] else None for row in rows
        ]
        return pa.array(edits, _EDIT)

    marked_text = when(col("marked").isNotNull(), make_valid_utf8("text"))
    edit = make_arrow_udf(spark, dedup_batch, _EDIT_TYPE)(marked_text, "marked")
    joined = lookup_join(
        namespace_columns(docs, doc=_document_order_key(), text=col("text")),
        duplicates_by_doc,
        ["doc"],
        "left",
    )
    # Wrap the UDF in a generator so Spark doesn't inline it into a later filter and recompute it.
    edited = joined.withColumn("edit", explode(array(edit)))
    blocks = coalesce("edit.blocks", array())
    return restore_columns(
        edited,
        text=coalesce("edit.text", "text"),
        removed_blocks=blocks,
        n_removed_lines=aggregate(
            blocks["n_lines"], lit(0), lambda acc, x: acc + x
        ).cast("long"),
        aligned_blocks=coalesce("aligned", array()),
    )


def _document_order_key() -> Column:
    """Return a key that identifies a document and defines its sort order."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _line_hash(line: Column) -> Column:
    return when(line.rlike(WORD_PATTERN), xxhash64(line))


def _find_duplicate_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return each line (``doc``, position ``at``) whose ``origin`` is in an earlier document."""
    lines = hashed_docs.select("doc", posexplode("lines").alias("at", "line")).dropna(
        subset="line"
    )
    location = struct("doc", "at")
    origins = lines.groupBy("line").agg(
        F.min(location).alias("origin"), count("*").alias("n_rows")
    )
    repeated_lines = materialize(origins.filter("n_rows > 1"))
    return (
        salted_lookup(lines, repeated_lines, "line", location)
        .filter("doc != origin.doc")
        .drop("line")
    )


def _find_candidate_pairs(rare_lines: DataFrame) -> DataFrame:
    """Pair each ``doc`` with every source (``partner``) of its rare lines, with the spans to align.

    Spans run from the first of these lines to the last. Any line shared outside them is frequent or
    belongs to another pair, so a long document isn't diffed in full for each source.
    """

    def line_span(pos_col: str) -> Column:
        return struct(
            F.min(pos_col).alias("start"),
            (F.max(pos_col) - F.min(pos_col) + 1).alias("size"),
        )

    return rare_lines.groupBy("doc", col("origin.doc").alias("partner")).agg(
        line_span("at").alias("own"), line_span("origin.at").alias("their")
    )


def _find_aligned_blocks(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Diff each pair and return every matching ``block`` and its positions (``places``) in ``doc``."""

    def with_lines(df: DataFrame, doc_col: str, side: str) -> DataFrame:
        joined = lookup_join(
            df, hashed_docs.withColumnRenamed("doc", doc_col), [doc_col]
        )
        lines = F.slice("lines", col(side)["start"] + 1, col(side)["size"])
        return joined.withColumn(f"{side}_lines", lines).drop("lines")

    def diff_batch(doc_lines: pa.Array, source_lines: pa.Array) -> pa.Array:
        rows = zip(doc_lines, source_lines, strict=True)
        return pa.array(
            [find_common_blocks(a.as_py(), b.as_py()) for a, b in rows],
            pa.list_(_MATCH),
        )

    pairs_with_lines = with_lines(with_lines(pairs, "partner", "their"), "doc", "own")
    matches = make_arrow_udf(pairs.sparkSession, diff_batch, _MATCHES_TYPE)(
        "own_lines", "their_lines"
    )
    first_line = col("own.start") + col("start")
    block = struct(
        first_line.alias("first_line"),
        col("size").alias("n_lines"),
        col("partner.doc_id").alias("source_id"),
        (col("their.start") + col("their_start")).alias("source_line"),
        "in_order",
    )
    positions = sequence(first_line, first_line + col("size") - 1)
    matched = pairs_with_lines.select("doc", "partner", "own", "their", inline(matches))
    return matched.select("doc", block.alias("block"), positions.alias("places"))


def _delete_blocks(
    text: str, marked_positions: list[int], min_block_chars: int
) -> dict:
    """Remove blocks that start and end on marked lines and contain only marked or blank lines."""
    lines = text.split("\n")
    nonblank_positions = [
        pos for pos, line in enumerate(lines) if line.strip(string.whitespace)
    ]
    duplicates = set(marked_positions)
    min_chars = 0 if duplicates.issuperset(nonblank_positions) else min_block_chars
    runs = (
        list(run)
        for is_duplicate, run in groupby(nonblank_positions, duplicates.__contains__)
        if is_duplicate
    )
    blocks, retained_lines, cursor = [], [], 0
    for positions in runs:
        if sum(len(lines[pos]) for pos in positions) >= min_chars:
            blocks.append(
                {
                    "first_line": positions[0],
                    "n_lines": positions[-1] - positions[0] + 1,
                }
            )
            retained_lines += lines[cursor : positions[0]]
            cursor = positions[-1] + 1
    return {"text": "\n".join(retained_lines + lines[cursor:]), "blocks": blocks}
