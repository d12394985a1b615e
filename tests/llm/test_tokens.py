"""Test fragment-based tokenization and the token count cache."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runrate.llm import tokenizer
from runrate.llm.recipe import COUNTING_TOKENIZER, PACKING_TOKENIZER, tokenizer_path
from runrate.llm.token_counts import count_tokens
from runrate.llm.tokenizer import Vocabulary
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_documents, prose

PIECE_TOKENIZER = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = (
    *"as'.,<|>=1 \n\t\r\u00a0\u2003\x85\x1c\u0301\u0338éΣİ",
    *(
        "  ",
        "'ll",
        "'S",
        "the",
        "The",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
)


@cache
def library_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


def assert_same_ids(path, texts):
    ids, offsets = Vocabulary.read(path).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [library_encoder(path)(text) for text in texts]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_TOKENIZER]
)
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        )
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(tokenizer_path(name), texts)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_encodes_latin_characters_within_words_and_at_boundaries(name):
    texts = [
        f"{c} {c}{c}. a{c}'s  {c}B\n{c}, {c}\u0301" for c in map(chr, range(0x180))
    ]
    assert_same_ids(tokenizer_path(name), texts)


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_FRAGMENTS", 10)
    for seed in range(3):
        assert_same_ids(tokenizer_path(PACKING_TOKENIZER), [prose(seed), "x" * 5000])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert_same_ids(str(tmp_path / "other.json"), ["one, two.\nthree"])


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def check_counts_and_get_cache_size(texts, name):
        path = tokenizer_path(name)
        counts_df = count_tokens(
            make_numbered_documents(spark, texts), path, str(tmp_path)
        )
        expected = [len(library_encoder(path)(text or "")) for text in texts]
        assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
            enumerate(expected)
        )
        return spark.read.parquet(str(tmp_path)).count()

    texts = [*EDGE_CASE_TEXTS, *["a <|endoftext|> copy"] * 300, prose(0, 100_000)]
    n_distinct = len(set(texts) - {None})
    assert check_counts_and_get_cache_size(texts, COUNTING_TOKENIZER) == n_distinct
    assert (
        check_counts_and_get_cache_size([*texts, "new", "new"], COUNTING_TOKENIZER)
        == n_distinct + 1
    )
    assert check_counts_and_get_cache_size(["new"], PIECE_TOKENIZER) == n_distinct + 2


def test_cache_hits_use_stored_counts_and_ignore_duplicate_entries(spark, tmp_path):
    docs_df = make_numbered_documents(spark, ["some words"])
    path = tokenizer_path(COUNTING_TOKENIZER)
    count_tokens(docs_df, path, str(tmp_path / "real"))
    cache_df = spark.read.parquet(str(tmp_path / "real")).replace(2, 77)
    cache_df.union(cache_df).write.parquet(
        str(tmp_path / "forged"), partitionBy="tokenizer"
    )
    assert collect_sorted(
        count_tokens(docs_df, path, str(tmp_path / "forged")), "n_tokens"
    ) == [(77,)]
