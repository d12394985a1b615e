"""License notice detection by exact phrase matching and approximate template matching.

A text block matches a template if it contains a given fraction of the template's distinct words.
Matching is an exact set-similarity join built from DataFrame functions. Words are ordered by block
frequency in the corpus, rarest first, and three filters prune pairs that can't qualify:

- prefix: a block must contain one of the template's rarest words, as it may miss only so many;
- length: it must have at least as many words as the minimum overlap;
- position: enough words must remain on both sides after their first common word.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from runrate.llm.expressions import (
    nested_literal,
    document_text,
    lower_ascii,
    find_all_matches,
    evaluate_once,
)
from runrate.llm.joins import restore_columns, namespace_columns
from runrate.operators.relational import lookup_join
from runrate.sources.scratch import materialize

# Matches a run of digits, letters and non-ASCII characters. The text must be lowercased first.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard sentences from public license notices, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Redistribution and use in source and binary forms, with or without modification": "bsd",
    "Licensed under the GNU General Public License": "gpl",
    "under the terms of the GNU General Public License as published by": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "No part of this publication may be reproduced without prior written permission": "reserved",
}

_DOCUMENT_KEYS = ("doc_id", "text_hash")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.85,
    block_separator: str = "\n",
    wrapped: bool = False,
) -> DataFrame:
    """Annotate each document (``doc_id``, ``text``) with the licenses it mentions.

    - ``n_words``: the word count.
    - ``n_base``: the number of phrase matches, ignoring the separators between words.
    - ``first_word``, ``last_word``: the zero-based word positions of the first and last such match.
    - ``base_labels``: the labels of the matched phrases. ``labels`` also includes those of the
      matched templates. Both are deduplicated, sorted and comma-separated.
    - ``notices``: the ``block``, ``label`` and ``containment`` of each template match.
    - ``score``: the highest containment, where a phrase match counts as 1.

    ``wrapped`` also finds notices that span line breaks; see ``template_matches``.

    A text with no matches, such as a null or empty one, has null positions, no labels and a score of
    0. Tied templates are all reported. Each row is scanned on its own text, regardless of its id.
    """
    matches = template_matches(docs, templates, threshold, block_separator, wrapped)
    notice = struct("block", "label", "containment")
    notices = matches.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    scanned = namespace_columns(
        docs,
        doc_id=F.col("doc_id"),
        text_hash=xxhash64("text"),
        scan=evaluate_once(
            lower_ascii(document_text()), lambda text: _scan_phrases(text, phrases)
        ),
    )
    matched_notices = coalesce("notices", array())
    starts = F.col("scan.places.start")
    base_labels = F.col("scan.places.label")
    return restore_columns(
        lookup_join(scanned, notices, _DOCUMENT_KEYS, "left"),
        n_words=F.col("scan.n_words").cast("long"),
        n_base=F.size(starts).cast("long"),
        first_word=array_min(starts).cast("long"),
        last_word=array_max(starts).cast("long"),
        base_labels=_format_labels(base_labels),
        labels=_format_labels(concat(base_labels, matched_notices["label"])),
        score=greatest(
            array_max(matched_notices["containment"]),
            (F.size(starts) > 0).cast("double"),
        ),
        notices=matched_notices,
    )


def template_matches(
    docs: DataFrame,
    templates: Mapping[str, str],
    threshold: float,
    block_separator: str = "\n",
    wrapped: bool = False,
) -> DataFrame:
    """Return every block-template pair with a ``containment`` of at least ``threshold``.

    Texts are split into blocks on the regex ``block_separator``. Blocks are numbered from 0.

    With ``wrapped``, each block is extended with the following blocks until they have enough words
    for the longest template, or one has no words. This matches notices at any line width without
    false positives from words scattered across a long text. Extended blocks overlap, so several may
    report the same notice.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template)}
    )
    max_template_words = max(
        (len(_tokenize(template)) for template in templates), default=0
    )
    lookahead = math.ceil(max_template_words / threshold) if wrapped else 0
    blocks = materialize(
        _template_words_by_block(docs, vocabulary, block_separator, lookahead)
    )
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: counts.get(word, 0))
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency)}

    entries = _build_prefix_index(templates, word_ranks, Fraction(str(threshold)))
    entry_type = "struct<word int, words_left int, needed int, template array<int>, label string>"
    prefix_index = docs.sparkSession.range(1).select(
        inline(nested_literal(entries, f"array<{entry_type}>"))
    )

    min_overlap = min((entry["needed"] for entry in entries), default=1)
    rank_map = nested_literal(word_ranks, "map<string, int>")
    size = F.size("words")
    probes = (
        blocks.filter(size >= min_overlap)
        .withColumn(
            "words", sort_array(transform("words", lambda word: rank_map[word]))
        )
        .select(
            "*",
            posexplode(F.slice("words", 1, size - min_overlap + 1)).alias("at", "word"),
        )
    )
    length_filter = size >= F.col("needed")
    position_filter = least(size - F.col("at"), "words_left") >= F.col("needed")
    candidates = probes.join(broadcast(prefix_index), "word").filter(
        length_filter & position_filter
    )

    overlap = array_intersect("words", "template")
    is_first_common_word = array_min(overlap) == F.col("word")
    return candidates.filter(
        is_first_common_word & (F.size(overlap) >= F.col("needed"))
    ).select(
        *_DOCUMENT_KEYS,
        "block",
        "label",
        (F.size(overlap) / F.size("template")).alias("containment"),
    )


def _template_words_by_block(
    docs: DataFrame, vocabulary: list[str], separator: str, lookahead: int
) -> DataFrame:
    """Return each block's distinct template words. Other words can't contribute to an overlap."""

    def summarize_block(words: Column) -> Column:
        template_words = array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        )
        return struct(F.size(words).alias("n_words"), template_words.alias("words"))

    blocks = transform(
        split("text", separator),
        lambda content: evaluate_once(
            find_all_matches(lower_ascii(content), LICENSE_WORD_PATTERN),
            summarize_block,
        ),
    )
    words = (
        evaluate_once(blocks, lambda col: _words_with_lookahead(col, lookahead))
        if lookahead
        else blocks["words"]
    )
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text").select(
        *_DOCUMENT_KEYS, posexplode(words).alias("block", "words")
    )


def _words_with_lookahead(blocks: Column, lookahead: int) -> Column:
    """Union each block's ``words`` with blocks covering its paragraph's next ``lookahead`` words."""

    def make_state(words: Column, remaining: Column, last_block: Column) -> Column:
        remaining = when(last_block["n_words"] > 0, remaining).otherwise(0)
        return struct(words.alias("words"), remaining.alias("wanted"))

    def merge_block(acc: Column, block: Column) -> Column:
        words = array_union(acc["words"], block["words"])
        merged = make_state(words, acc["wanted"] - block["n_words"], block)
        return when(acc["wanted"] > 0, merged).otherwise(acc)

    def extend_block(block: Column, index: Column) -> Column:
        initial_state = make_state(block["words"], lit(lookahead), block)
        return aggregate(
            F.slice(blocks, index + 2, lookahead), initial_state, merge_block
        )["words"]

    return transform(blocks, extend_block)


def _build_prefix_index(
    templates: Mapping[str, str], word_ranks: Mapping[str, int], threshold: Fraction
) -> list[dict]:
    entries = []
    for text, label in templates.items():
        template = sorted({word_ranks[word] for word in _tokenize(text)})
        min_overlap = math.ceil(threshold * len(template))
        template_fields = {"needed": min_overlap, "template": template, "label": label}
        for pos, word in enumerate(template[: len(template) - min_overlap + 1]):
            entries.append(
                {"word": word, "words_left": len(template) - pos, **template_fields}
            )
    return entries


def _scan_phrases(text: Column, phrases: Mapping[str, str]) -> Column:
    def scan(words: Column) -> Column:
        empty_array = array().cast("array<struct<start int, label string>>")
        matches = (
            _find_phrase_positions(text, words, _tokenize(phrase), label)
            for phrase, label in phrases.items()
        )
        return struct(
            F.size(words).alias("n_words"),
            concat(empty_array, *matches).alias("places"),
        )

    return evaluate_once(find_all_matches(text, LICENSE_WORD_PATTERN), scan)


def _find_phrase_positions(
    text: Column, words: Column, phrase: Sequence[str], label: str
) -> Column:
    def match_at(_: Column, start: Column) -> Column:
        is_match = reduce(
            and_, (get(words, start + k) == word for k, word in enumerate(phrase))
        )
        return when(is_match, struct(start.alias("start"), lit(label).alias("label")))

    # A substring search is far cheaper than scanning the word array, and rules out most texts.
    is_candidate = reduce(and_, (text.contains(word) for word in phrase))
    return when(is_candidate, array_compact(transform(words, match_at))).otherwise(
        array()
    )


def _tokenize(text: str) -> list[str]:
    words = re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"a phrase or template needs at least one word: {text!r}")
    return words


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
