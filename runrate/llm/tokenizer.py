"""Encode text as token ids using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

These libraries encode about 1 MB/s and spend nearly all of that time on repeated words. To avoid
this, texts are split at boundaries that no token can span, and each distinct fragment is encoded
once. For the two pre-tokenization configs below, the ids match those from encoding the full text.
With any other tokenizer, texts are encoded without splitting.
"""

import codecs
import hashlib
import json
import re
import string
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from runrate.llm.batches import to_binary_array, get_text_buffers

TOKEN_ID = np.dtype("<u4")

MAX_REMEMBERED_FRAGMENTS = 600_000
MAX_CACHED_FRAGMENT_BYTES = 32

# Latin-1 letters whose UTF-8 encoding is 0xC3 followed by one continuation byte.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_ENDS_LATIN_LETTER = np.isin(np.arange(256), list(_LATIN_LETTERS.encode()[1::2]))
_PLAIN_WORD = re.compile(f" ?[A-Za-z{_LATIN_LETTERS}]+")

# Byte-level models map printable bytes to themselves and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Normalizer and pre-tokenizer config for standard byte-level BPE, as stored in the tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_SPLITTING = (None, {**_BYTE_LEVEL, "use_regex": True})

# The corresponding config for BPE on lowercased words, which drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTING = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents that can be broadcast to executors without access to the file.

    ``version`` changes whenever the file contents or the tokenizer library version change.
    """

    library: str
    version: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if library is None:
            raise ValueError(f"a tokenizer file must end in .json or .model: {path}")
        content = Path(path).read_bytes()
        release = f"{library} {version(library)}\n".encode()
        return cls(library, hashlib.sha256(release + content).hexdigest()[:32], content)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        No special tokens are added, and no truncation or padding is applied. Special token strings
        in the input get the library's default handling.
        """
        return _get_worker_encoder(self).encode(texts)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._known: dict[bytes, bytes] = {}
        self._may_cut = np.zeros((256, 256), bool)
        if vocabulary.library == "sentencepiece":
            self._ids_of = SentencePieceProcessor(model_proto=vocabulary.content).encode
            return
        self._tokenizer = Tokenizer.from_buffer(vocabulary.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = self._ids_of_text
        config = json.loads(vocabulary.content)
        split_config = (config["normalizer"], config["pre_tokenizer"])
        added_tokens = config["added_tokens"]
        if split_config in (_BYTE_SPLITTING, _WORD_SPLITTING) and all(
            map(_is_standalone_token, added_tokens)
        ):
            self._model = self._tokenizer.model
            self._folds_words = split_config == _WORD_SPLITTING
            self._ids_of = self._ids_of_fragment
            self._may_cut = _build_safe_split_table(added_tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(_encode_byte_pairs(data))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_ids = self._encode_distinct(
            fragments.dictionary.to_numpy(False).tolist()
        )
        ids, offsets = get_text_buffers(
            pa.array(distinct_ids, pa.large_binary()).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID),
            offsets[np.searchsorted(boundaries, text_offsets)] // TOKEN_ID.itemsize,
        )

    def _encode_distinct(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent fragments tend to be cached first.
            self._known = dict(
                islice(self._known.items(), MAX_REMEMBERED_FRAGMENTS // 2)
            )
        encoded = list(map(self._known.get, fragments))
        for i in [i for i, cached in enumerate(encoded) if cached is None]:
            ids = self._ids_of(fragments[i].decode(errors="replace"))
            encoded[i] = struct.pack(f"<{len(ids)}I", *ids)
            if len(fragments[i]) <= MAX_CACHED_FRAGMENT_BYTES:
                self._known[fragments[i]] = encoded[i]
        return encoded

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_fragment(self, fragment: str) -> list[int]:
        """Encode a fragment. Plain words bypass pre-tokenization, which dominates the cost."""
        if not _PLAIN_WORD.fullmatch(fragment):
            return self._ids_of_text(fragment)
        word = fragment.lstrip().lower() if self._folds_words else fragment
        byte_level_word, _ = codecs.charmap_decode(
            word.encode(), "strict", _BYTE_CHARACTERS
        )
        return [token.id for token in self._model.tokenize(byte_level_word)]


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Return this worker process's encoder, whose fragment cache persists across tasks."""
    return _Encoder(vocabulary)


def _is_standalone_token(token: dict) -> bool:
    """Return whether an added token matches regardless of context and never inside a plain word."""
    has_options = any(
        token[name] for name in ("lstrip", "rstrip", "single_word", "normalized")
    )
    content = token["content"]
    return (
        not has_options
        and content.isascii()
        and not _PLAIN_WORD.fullmatch(f"{content}a")
    )


def _build_safe_split_table(added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of byte pairs where text can be split without changing its token ids."""
    can_split = np.zeros((256, 256), bool)
    visible_chars = string.ascii_letters + string.digits + string.punctuation
    for before, after in (
        (visible_chars, " \n"),
        (string.ascii_letters, string.punctuation),
    ):
        can_split[np.ix_(list(before.encode()), list(after.encode()))] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16.

    The first byte of a pair is treated as "a" if it ends a Latin-1 letter.
    """
    first_bytes = data[:-1].astype(np.uint16)
    char_ends = np.flatnonzero(data[:-2] == 0xC3) + 1
    first_bytes[char_ends[_ENDS_LATIN_LETTER[data[char_ends]]]] = ord("a")
    return first_bytes << 8 | data[1:]
