"""Tokenize text, caching the token ids of each distinct fragment.

A tokenizer never merges across certain boundaries, such as the start of a word. Texts are split at
those boundaries, and only fragments missing from the worker's cache are passed to the tokenizer.
"""

import codecs
import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8, shiftright
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from billfold.llm import arrays
from billfold.llm.runtime import map_by_bytes, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20

# A widely used pre-tokenizer pattern: contractions, runs of letters, single digits, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A single word of Latin-1 or basic Cyrillic letters, which behave the same in all Unicode versions.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+")
# Byte-level models map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_VISIBLE, _LETTER, _SEPARATOR = 1, 2, 4
_BYTE_CLASS_FLAGS = np.array(
    [
        _VISIBLE * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
        + _LETTER * (chr(byte) in string.ascii_letters)
        + _SEPARATOR * (chr(byte) in string.punctuation + string.whitespace)
        for byte in range(256)
    ],
    np.uint8,
)


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in a binary column of packed token ids."""
    return shiftright(length(ids), 2).cast("long")


class Encoder(ABC):
    """Base class for tokenizers. Subclasses define how to split text and encode the fragments.

    Encoders are broadcast, so each worker reuses one instance and its cache across tasks.
    """

    def __init__(self, largest_id: int) -> None:
        self.largest_id = largest_id
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which text can be split without changing its ids."""

    @abstractmethod
    def encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        """Return the token ids of each fragment."""

    def prepare(self, text: Column) -> Column:
        """Convert text to UTF-8 bytes. Null becomes empty, and invalid UTF-8 becomes U+FFFD."""
        return to_utf8_bytes(make_valid_utf8(text))

    def encode(
        self, texts: pa.Array, first: int | None = None, last: int | None = None
    ) -> pa.Array:
        """Encode prepared texts as packed little-endian uint32 token ids.

        If given, ``first`` is prepended and ``last`` is appended to each text's ids.
        """
        data, offsets = arrays.flatten_binary(texts)
        split_mask = np.append(self.cuts(data), True)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        fragments = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        ids, id_offsets = arrays.flatten_binary(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        encoded = arrays.to_binary_array(
            ids, id_offsets[np.searchsorted(split_offsets, offsets)]
        )
        prefix, suffix = (
            np.array([] if i is None else i, ID_TYPE).tobytes() for i in (first, last)
        )
        return pc.binary_join_element_wise(prefix, encoded, suffix, b"")

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        match_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        combined_ids = pa.concat_arrays(
            [self._known_ids, *self._encode_new(cache_misses)]
        )
        # Frequent fragments appear early, so a full cache stops growing instead of evicting.
        if self._known.nbytes + combined_ids.nbytes < _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                combined_ids,
            )
        return combined_ids.take(cache_indices)

    def _encode_new(self, fragments: pa.Array) -> Iterator[pa.Array]:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        for row_slice in arrays.slice_by_bytes(fragments, 1 << 14):
            encoded = self.encode_fragments(texts[row_slice].tolist())
            ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
            yield arrays.to_binary_array(
                ids, arrays.lengths_to_offsets(list(map(len, encoded)))
            )


def tokenize(
    docs: DataFrame, encoder: Encoder, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Replace ``text`` with a binary ``ids`` column of packed little-endian uint32 token ids.

    If given, ``first`` is prepended and ``last`` is appended to each row's ids. Null text is
    treated as empty. All rows and other columns are preserved, except an existing ``ids`` column.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = broadcast_encoder.value.encode(batch["text"], first, last)
        return batch.append_column("ids", ids).drop_columns("text")

    texts_df = docs.drop("ids").withColumn("text", encoder.prepare(col("text")))
    schema = StructType(
        [*texts_df.drop("text").schema, StructField("ids", BinaryType())]
    )
    return map_by_bytes(texts_df, "text", encode_batch, schema, BATCH_BYTES)


class JsonTokenizer(Encoder):
    """Encoder backed by a Hugging Face ``tokenizers`` JSON file. Adds no special tokens.

    The ids match the library's output for the whole text. Texts are split only if that is known to
    be safe for the configured normalizer and pre-tokenizer, and are encoded whole otherwise.
    Executors don't need access to the file.
    """

    def __init__(self, path: str | Path) -> None:
        self._source = Path(path).read_text(encoding="utf-8")
        super().__init__(max(Tokenizer.from_str(self._source).get_vocab().values()))
        config = json.loads(self._source)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._cuttable = _splits_at_words(config)
        self._lower_case = {"type": "Lowercase"} in _get_pipeline_steps(
            config["normalizer"]
        )
        self._keeps_spaces = len(_get_pipeline_steps(config["pre_tokenizer"])) == 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        """Encode fragments, passing plain words directly to the model for a 4x speedup."""
        words = list(map(self._as_model_word, fragments))
        fallback_fragments = [
            fragment
            for fragment, word in zip(fragments, words, strict=True)
            if not word
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(
                fallback_fragments, add_special_tokens=False
            )
        )
        tokenize_word = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize_word(word)] if word else next(encodings).ids
            for word in words
        ]

    def _as_model_word(self, fragment: str) -> str | None:
        """Normalize and pre-tokenize a plain word. Return None if the fast path doesn't apply."""
        if not (self._cuttable and _PLAIN_WORD.fullmatch(fragment)):
            return None
        word = fragment if self._keeps_spaces else fragment.lstrip()
        word = word.lower() if self._lower_case else word
        return codecs.charmap_decode(word.encode(), "strict", _BYTE_TO_UNICODE)[0]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark splits before a word's leading space, after its letters, and after a lone newline."""
        split_mask = np.zeros(len(data), bool)
        if not self._cuttable:
            return split_mask
        byte_flags = _BYTE_CLASS_FLAGS[data]
        is_visible = (byte_flags & _VISIBLE).astype(bool)
        split_mask[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
        split_mask[1:] |= (byte_flags[:-1] & _LETTER).astype(bool) & (
            byte_flags[1:] & _SEPARATOR
        ).astype(bool)
        split_mask[2:] |= (
            is_visible[:-2]
            & (data[:-2] < 0x80)
            & (data[1:-1] == ord("\n"))
            & is_visible[2:]
        )
        content = data.tobytes()
        for token in self._added:
            offset = content.find(token)
            while offset >= 0:
                split_mask[max(offset - 1, 0) : offset + len(token)] = False
                offset = content.find(token, offset + 1)
        return split_mask


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer config, which may be a sequence or None."""
    return (
        component.get("normalizers") or component.get("pretokenizers") or [component]
        if component
        else []
    )


def _splits_at_words(config: dict) -> bool:
    """Return whether all preprocessing steps are unaffected by ``JsonTokenizer`` split points."""

    def byte_level_config(use_regex: bool) -> dict:
        options = {
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": use_regex,
        }
        return {"type": "ByteLevel"} | options

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    normalizers = _get_pipeline_steps(config["normalizer"])
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"])
    for token in config["added_tokens"]:
        options = (
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(options) or not token["content"].startswith("<"):
            return False
    if pre_tokenizers == [word_split | {"invert": True}, byte_level_config(False)]:
        return all(step in safe_normalizers for step in normalizers)
    return pre_tokenizers == [byte_level_config(True)] and not normalizers
