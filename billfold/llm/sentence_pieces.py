"""SentencePiece BPE encoding and decoding, without running the merge loop on the input text.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*, meaning
that encoding the pair's concatenated text yields the same pair. Each prefix therefore has a unique
last token: the piece ending there that is compatible with the last token before it. An Aho-Corasick
automaton finds the pieces ending at each position, one pass fills the last-token table, and
backtracking recovers the ids. Runtime is linear in the text length, regardless of word length.
"""

import math
import re
from functools import cached_property
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, make_valid_utf8, replace, when
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from billfold.llm import arrays
from billfold.llm.runtime import map_by_bytes
from billfold.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder, tokenize

_SPACE_SYMBOL = "▁"
_PIECE_TYPE = ModelProto.SentencePiece
_MAX_TESTED_PAIRS = 400_000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _MergeState(NamedTuple):
    """One step in a piece's merge sequence: its first and last symbols and the next merge score."""

    first: str
    last: str
    next_score: float


class SentencePieceModel(Encoder):
    """A tokenizer that produces the same ids and text as the ``sentencepiece`` library.

    The model must be BPE with byte fallback, no normalization, and no user-defined or unused
    pieces; other models raise ``ValueError``. Executors don't need access to the model file.
    """

    def __init__(self, path: str | Path) -> None:
        model = ModelProto.FromString(Path(path).read_bytes())
        super().__init__(len(model.pieces) - 1)
        trainer = model.trainer_spec
        self._dummy_prefix = model.normalizer_spec.add_dummy_prefix
        self.begin_id = trainer.bos_id
        self.end_id = trainer.eos_id
        self._kinds = np.array([piece.type for piece in model.pieces], np.int8)
        self._pieces = [
            piece.piece.replace(_SPACE_SYMBOL, " ") for piece in model.pieces
        ]
        self._ids = {self._pieces[i]: i for i in self._ids_of_kind(_PIECE_TYPE.NORMAL)}
        self._scores = {piece: model.pieces[i].score for piece, i in self._ids.items()}
        self._byte_ids = {
            int(self._pieces[i][1:-1], 16): i
            for i in self._ids_of_kind(_PIECE_TYPE.BYTE)
        }
        self._unknown = trainer.unk_surface
        if not self._supports(model):
            raise ValueError(f"{path} is no plain BPE model with byte fallback.")
        self._splits_at_words = not any(" " in piece.lstrip(" ") for piece in self._ids)
        self._tested: dict[int, bool] = {}

    def _ids_of_kind(self, piece_type: int) -> list[int]:
        return np.flatnonzero(self._kinds == piece_type).tolist()

    def _supports(self, model: ModelProto) -> bool:
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        return (
            trainer.model_type == TrainerSpec.BPE
            and len(self._byte_ids) == 256
            and normalizer.escape_whitespaces
            and not normalizer.precompiled_charsmap
            and not model.denormalizer_spec.precompiled_charsmap
            and not (
                normalizer.remove_extra_whitespaces
                or trainer.treat_whitespace_as_suffix
            )
            and not np.isin(
                self._kinds, [_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED]
            ).any()
            and set("".join(self._ids)) <= self._ids.keys()
        )

    def prepare(self, text: Column) -> Column:
        normalized = replace(make_valid_utf8(text), lit(_SPACE_SYMBOL), lit(" "))
        prefix = lit(" " if self._dummy_prefix else "")
        return when(text != "", concat(prefix, normalized)).otherwise("").cast("binary")

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark a split before each run of spaces, unless any piece has a non-leading space."""
        is_space = data == ord(" ")
        return is_space & arrays.changes(is_space) & self._splits_at_words

    def encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        return [self._read_back(text, self.last_tokens(text)) for text in fragments]

    def last_tokens(self, text: str) -> list[int]:
        """Return each prefix's last token, indexed by length; -1 if no piece ends there."""
        table = [-1] * (len(text) + 1)
        pair_cache = self._tested
        for last_char_idx, (token, length) in self._automaton.iter(text):
            end = last_char_idx + 1
            if table[end] < 0:
                prev_token = table[end - length]
                is_compatible = prev_token < 0 or pair_cache.get(
                    pair_key := prev_token << 24 | token
                )
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_TESTED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        prev_token, token
                    )
                if is_compatible:
                    table[end] = token
        return table

    def compatible(self, left: int, right: int) -> bool:
        """Return whether both pieces are fully merged before any merge across their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        left_states = iter(self._stages[left])
        right_states = iter(self._stages[right])
        (_, last, left_score), (first, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self._scores.get(last + first)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if right_score > left_score:
                first, _, right_score = next(right_states)
            elif left_score > -math.inf:
                _, last, left_score = next(left_states)
            else:
                return True

    def _read_back(self, text: str, table: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            token = table[end]
            if token < 0:
                end -= 1
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                end -= len(self._pieces[token])
                ids.append(token)
        return ids[::-1]

    @cached_property
    def _stages(self) -> dict[int, list[_MergeState]]:
        """The merge sequence that builds each piece from its characters, if it is reachable."""
        states_by_token = {}
        for piece, token in self._ids.items():
            symbols, states = list(piece), []
            while not states or states[-1].next_score > -math.inf:
                scores = [
                    self._scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-math.inf)
                states.append(_MergeState(symbols[0], symbols[-1], best_score))
                if best_score > -math.inf:
                    idx = scores.index(best_score)
                    symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            if len(symbols) == 1:
                states_by_token[token] = states
        return states_by_token

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._stages:
            automaton.add_word(self._pieces[token], (token, len(self._pieces[token])))
        automaton.make_automaton()
        return automaton

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each binary sequence of token ids to text, treating null as empty."""
        data, offsets = arrays.flatten_binary(encoded.fill_null(b""))
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        content, byte_offsets = arrays.flatten_binary(self._surfaces.take(ids))
        piece_types, texts = self._kinds[ids], []
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            while start < stop and piece_types[start] == _PIECE_TYPE.CONTROL:
                start += 1
            if _PIECE_TYPE.CONTROL in piece_types[start : max(start, stop - 1)]:
                text = self._decode_runs(ids[start:stop])
            else:
                text = _decode_bytes(
                    content[byte_offsets[start] : byte_offsets[stop]].tobytes()
                )
            has_prefix = (
                self._dummy_prefix
                and start < stop
                and piece_types[start] == _PIECE_TYPE.NORMAL
            )
            texts.append(text.removeprefix(" ") if has_prefix else text)
        return pa.array(texts, pa.string())

    def _decode_runs(self, ids: np.ndarray) -> str:
        """Decode runs separately: control tokens emit no text, but no character may span one."""
        runs = groupby(
            ids.tolist(), lambda token: self._kinds[token] == _PIECE_TYPE.CONTROL
        )
        surfaces = (self._surfaces.take(list(run)).to_pylist() for _, run in runs)
        return "".join(_decode_bytes(b"".join(run)) for run in surfaces)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each token id, as bytes."""
        overrides = {_PIECE_TYPE.CONTROL: "", _PIECE_TYPE.UNKNOWN: self._unknown}
        pairs = zip(self._kinds.tolist(), self._pieces, strict=True)
        surfaces = [
            overrides.get(piece_type, piece).encode() for piece_type, piece in pairs
        ]
        for byte, token in self._byte_ids.items():
            surfaces[token] = bytes([byte])
        return pa.array(surfaces, pa.binary())


def _decode_bytes(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )


def encode_texts(
    docs: DataFrame, model: SentencePieceModel, add_special_tokens: bool = True
) -> DataFrame:
    """Replace ``text`` with binary token ``ids``, adding BOS and EOS tokens by default.

    Null text is treated as empty. All rows and other columns are preserved, except that an existing
    ``ids`` column is replaced.
    """
    return tokenize(
        docs, model, *((model.begin_id, model.end_id) if add_special_tokens else ())
    )


def decode_ids(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode the binary ``ids`` into a ``text`` column, replacing any existing one."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("text", broadcast_model.value.decode(batch["ids"]))

    schema = StructType([*df.drop("text").schema, StructField("text", StringType())])
    return map_by_bytes(df.drop("text"), "ids", decode_batch, schema, BATCH_BYTES)
