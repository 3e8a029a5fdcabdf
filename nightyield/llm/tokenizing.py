"""Batch tokenization with a per-task cache to avoid tokenizing the same word repeatedly."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nightyield.llm.batches import (
    sizes_to_bounds,
    byte_class_table,
    to_list_array,
    strings,
    utf8_buffers,
)

# Per-task cache size limit.
_MEMO_BYTES = 24 << 20
_CHUNKS_PER_CALL = 4_000
_CHUNKS_PER_CONCAT = 64
_WORDS_PER_CONCAT = 16

# Texts are chunked at guaranteed pre-token boundaries: before a space not followed by whitespace (non-ASCII
# whitespace starts with one of the four excluded lead bytes), and between an ASCII letter and a word terminator.
_IS_VISIBLE_LEAD_BYTE = np.frombuffer(
    byte_class_table(rb"[^\x00-\x20\xC2\xE1-\xE3]"), bool
)
_LETTER = byte_class_table(rb"[A-Za-z]")
_WORD_TERMINATORS = ",.\n"

# Used to check that chunking preserves a tokenizer's pre-tokens. If it does not, chunking is disabled.
_PROBE_CHUNKS = (
    "It's ",
    " of",
    " the",
    "\n\n",
    " 12",
    " 345,",
    " 'll",
    ".",
    " Éa\t",
    " ...",
    " ?",
    " in",
    ",'s",
    " a  ",
)

# SentencePiece encodes a space as this marker. A word includes all of its leading markers.
_SPACE_MARKER = "▁"
_SPACE_MARKER_BYTES = _SPACE_MARKER.encode()
_MARKED_WORD_PATTERN = re.compile(
    f"{_SPACE_MARKER}*+[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+"
)

# A byte-level vocabulary maps these bytes to their Latin-1 characters, and the rest sequentially from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class BatchTokenizer(Protocol):
    """Tokenizer interface for use in Spark tasks. Does not truncate, pad or add tokens."""

    def ids(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return the token ids of each text."""

    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Split each text into pre-tokens: normalised words and special tokens that are tokenized independently."""

    def count_pieces(self, pre_tokens: pa.LargeStringArray) -> pa.Array:
        """Return the number of tokens in each pre-token."""

    @property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The decoded bytes of each token, indexed by token id."""

    @cached_property
    def adds_space(self) -> bool:
        """Whether the tokenizer prepends a space to its input."""
        return (
            self.token_bytes[self.ids(pa.array(["a"], pa.large_string()))[0][0].as_py()]
            .as_py()
            .startswith(b" ")
        )


def load_tokenizer(
    spark: SparkSession, path: str, special_tokens: bool = True
) -> BatchTokenizer:
    """Load a ``.model`` file with SentencePiece, or any other file with Hugging Face ``tokenizers``.

    The file is read on the driver and broadcast, so executors need no local copy. If ``special_tokens`` is false,
    special token strings are treated as ordinary text. SentencePiece always treats them that way.
    """
    if Path(path).suffix == ".model":
        return _SentencePieceTokenizer(spark, path)
    return _HuggingFaceTokenizer(spark, path, special_tokens)


class _SentencePieceTokenizer(BatchTokenizer):
    """SentencePiece backend. Treats special token strings as ordinary text."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    def ids(self, texts: pa.LargeStringArray) -> pa.ListArray:
        words = self.pre_tokens(texts)
        token_ids = self._known_ids.lookup(words.values.cast(pa.large_string()))
        return to_list_array(
            token_ids.offsets.to_numpy()[words.offsets.to_numpy()], token_ids.values
        )

    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.ListArray:
        if not self._may_cut:
            return to_list_array(np.arange(len(texts) + 1), texts.cast(pa.string()))
        data, bounds = utf8_buffers(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_string())
        )
        markers = np.flatnonzero(data == _SPACE_MARKER_BYTES[0])
        markers = markers[
            (data[markers + 1] == _SPACE_MARKER_BYTES[1])
            & (data[markers + 2] == _SPACE_MARKER_BYTES[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + len(_SPACE_MARKER_BYTES)] = False
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return to_list_array(
            np.searchsorted(word_bounds, bounds),
            strings(data, word_bounds).cast(pa.string()),
        )

    def count_pieces(self, pre_tokens: pa.LargeStringArray) -> pa.Array:
        return self._encode(pre_tokens).value_lengths()

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        return pa.array(
            map(decode_token, range(self._model.vocab_size())), pa.large_binary()
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition.value)

    @cached_property
    def _may_cut(self) -> bool:
        """Whether splitting into words is safe: the first word also gets a marker, and no piece spans two words."""
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        return self._model.normalize("a") == f"{_SPACE_MARKER}a" and all(
            map(_MARKED_WORD_PATTERN.fullmatch, pieces)
        )

    @cached_property
    def _known_ids(self) -> "_Memo":
        return _Memo(self._encode, pa.uint32())

    @cached_property
    def _marked(self) -> np.ndarray:
        """Two masks indexed by token id: whether the piece starts with a space marker, and whether it ends with one."""
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        return np.array(
            [
                (piece.startswith(_SPACE_MARKER), piece.endswith(_SPACE_MARKER))
                for piece in pieces
            ]
        ).T

    def _encode(self, words: pa.LargeStringArray) -> pa.ListArray:
        if not self._may_cut:
            return pa.array(
                self._model.encode(words.to_pylist(), num_threads=1),
                pa.list_(pa.uint32()),
            )
        # Encode words in concatenated segments, then recover word boundaries from the space markers.
        # Trailing markers must end a segment, or they would merge with the next word.
        data, bounds = utf8_buffers(words)
        is_segment_boundary = np.append(True, pc.ends_with(words, _SPACE_MARKER)) | (
            np.arange(len(bounds))[::-1] % _WORDS_PER_CONCAT == 0
        )
        encoded = self._model.encode(
            [
                segment[1:]
                for segment in strings(data, bounds[is_segment_boundary]).to_pylist()
            ],
            num_threads=1,
        )
        # The model restores the stripped leading marker, except for empty input.
        token_ids = pa.array(
            [ids or [self._model.piece_to_id(_SPACE_MARKER)] for ids in encoded],
            pa.list_(pa.uint32()),
        )
        starts_with_marker, ends_with_marker = self._marked[
            :, token_ids.values.to_numpy()
        ]
        is_word_boundary = np.append(starts_with_marker, True) & ~np.append(
            False, ends_with_marker
        )
        is_word_boundary[token_ids.offsets.to_numpy()] = True
        return to_list_array(np.flatnonzero(is_word_boundary), token_ids.values)


class _HuggingFaceTokenizer(BatchTokenizer):
    """Hugging Face backend. Recognises special token strings in the input if ``special_tokens`` is true."""

    def __init__(self, spark: SparkSession, path: str, special_tokens: bool):
        definition = Path(path).read_text(encoding="utf-8")
        if not special_tokens:
            config = json.loads(definition)
            regular_tokens = [
                token for token in config["added_tokens"] if not token["special"]
            ]
            definition = json.dumps(config | {"added_tokens": regular_tokens})
        self._definition = spark.sparkContext.broadcast(definition)

    def ids(self, texts: pa.LargeStringArray) -> pa.ListArray:
        return self._by_chunk(texts, self._known_ids)

    def pre_tokens(self, texts: pa.LargeStringArray) -> pa.ListArray:
        return self._by_chunk(texts, self._known_pre_tokens)

    def count_pieces(self, pre_tokens: pa.LargeStringArray) -> pa.Array:
        model = self._tokenizer.model
        special_tokens = self._special
        counts = [
            1 if word in special_tokens else len(model.tokenize(word))
            for word in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int32())

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        if not isinstance(self._tokenizer.pre_tokenizer, ByteLevel):
            raise ValueError(
                "Only the tokens of a byte-level tokenizer stand for bytes of the text"
            )
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
        )

        def decode_token(token: str) -> bytes:
            return (
                token.encode()
                if token in self._special
                else token.translate(byte_decoder).encode("latin-1", "replace")
            )

        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(map(decode_token, tokens), pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special(self) -> set[str]:
        return {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }

    @cached_property
    def _may_cut(self) -> bool:
        expected, *per_chunk = self._split(
            pa.array(["".join(_PROBE_CHUNKS), *_PROBE_CHUNKS])
        ).to_pylist()
        preserves_special_tokens = set(" " + _WORD_TERMINATORS).isdisjoint(
            "".join(self._special)
        )
        return preserves_special_tokens and expected == [
            word for chunk_words in per_chunk for word in chunk_words
        ]

    @cached_property
    def _token_lengths(self) -> np.ndarray | None:
        """Byte lengths indexed by token id, or ``None`` if the tokenizer may not preserve the input bytes."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            return None
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return np.array(
            [
                len(token.encode() if token in self._special else token)
                for token in tokens
            ]
        )

    @cached_property
    def _known_ids(self) -> "_Memo":
        return _Memo(self._encode, pa.uint32())

    @cached_property
    def _known_pre_tokens(self) -> "_Memo":
        return _Memo(self._split, pa.string())

    def _encode(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        def encode(texts: pa.LargeStringArray) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )

        if self._token_lengths is None or not self._may_cut:
            return encode(chunks)
        # Concatenate words to amortise per-call overhead, then recover their boundaries from token byte lengths.
        data, bounds = utf8_buffers(chunks)
        is_segment_boundary = ~self._before_words(data, bounds)[bounds] | (
            np.arange(len(bounds)) % _CHUNKS_PER_CONCAT == 0
        )
        ids = encode(strings(data, bounds[is_segment_boundary])).values
        return to_list_array(
            np.searchsorted(
                sizes_to_bounds(self._token_lengths[ids.to_numpy()]), bounds
            ),
            ids,
        )

    def _split(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._special
        special_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )

        def pre_tokenize(part: str) -> list[str]:
            if part in special_tokens:
                return [part]
            part = normalizer.normalize_str(part) if normalizer else part
            return (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(part)]
                if pre_tokenizer
                else [part]
            )

        split_chunks = map(
            special_token_pattern.split, chunks.to_numpy(zero_copy_only=False)
        )
        pre_tokens = [
            [word for part in parts if part for word in pre_tokenize(part)]
            for parts in split_chunks
        ]
        return pa.array(pre_tokens, pa.list_(pa.string()))

    def _before_words(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, of spaces guaranteed to start a pre-token."""
        can_start_word = _IS_VISIBLE_LEAD_BYTE.copy()
        can_start_word[[token.encode()[0] for token in self._special]] = False
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = can_start_word[data[spaces + 1]]
        is_boundary[bounds - 1] = False
        return is_boundary

    def _by_chunk(self, texts: pa.LargeStringArray, cache: "_Memo") -> pa.ListArray:
        data, bounds = utf8_buffers(texts)
        chunk_bounds = bounds
        if self._may_cut:
            is_boundary = self._before_words(data, bounds)
            is_letter = np.frombuffer(data.tobytes().translate(_LETTER), bool)
            for terminator in _WORD_TERMINATORS:
                is_boundary[1:-1] |= is_letter[:-1] & (data[1:] == ord(terminator))
            is_boundary[bounds] = True
            chunk_bounds = np.flatnonzero(is_boundary)
        results = cache.lookup(strings(data, chunk_bounds))
        return to_list_array(
            results.offsets.to_numpy()[np.searchsorted(chunk_bounds, bounds)],
            results.values,
        )


class _Memo:
    """A size-bounded cache of the list that ``compute`` returns for each string."""

    def __init__(
        self,
        compute: Callable[[pa.LargeStringArray], pa.ListArray],
        element_type: pa.DataType,
    ):
        self._compute = compute
        self._keys = pa.array([], pa.large_string())
        self._values = pa.array([], pa.list_(element_type))

    def lookup(self, wanted: pa.LargeStringArray) -> pa.ListArray:
        # Frequent strings tend to appear early, so evict the newer half of the cache.
        while len(self._keys) and self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._keys, self._values = (
                array[: len(array) // 2] for array in (self._keys, self._values)
            )
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, wanted]).dictionary_encode()
        self._keys, batch_starts = encoded.dictionary, range(
            num_cached, len(encoded.dictionary), _CHUNKS_PER_CALL
        )
        computed = (
            self._compute(self._keys[start : start + _CHUNKS_PER_CALL])
            for start in batch_starts
        )
        self._values = pa.concat_arrays([self._values, *computed])
        return self._values.take(encoded.indices[num_cached:])
