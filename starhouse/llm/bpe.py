"""Byte-level BPE encoding and decoding with a given vocabulary.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
running BPE on the bytes of just that pair yields the same two tokens. The encoder therefore never replays
merges over the full text. It greedily picks the longest token compatible with the previous one, and
backtracks when there is none. Every prefix has exactly one such sequence, so each position is visited at
most once and encoding takes linear time, even for a megabyte of text with no spaces.
"""

from __future__ import annotations

import base64
import math
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starhouse.llm.expressions import sanitize_text
from starhouse.llm.tasks import ColumnBatch, with_batch_udf_columns

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16, the version tiktoken uses for splitting. The regex
# package recognizes them, so they are masked with a permanently unassigned code point to match tiktoken.
NEWER_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
UNASSIGNED_CHAR = "\uffff"

TOKEN_ID_DTYPE = np.dtype("<u4")
PAIR_CACHE_SIZE = 1 << 18
REMEMBERED_PIECES = 1 << 19
MAX_CACHED_PIECE_LENGTH = 64


def _compile_range_pattern(ranges: Sequence[str]) -> re.Pattern:
    """Compile a regex matching any character in the ascending hex ``ranges``. One check rejects all lower ones."""
    char_class = "".join(
        "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
        for hex_range in ranges
    )
    return re.compile(f"[{char_class[0]}-{char_class[-1]}](?<=[{char_class}])")


_NEWER_CHAR_PATTERN = _compile_range_pattern(NEWER_CODE_POINTS)


class _PieceCache(dict):
    """Cache of encodings for short pieces, populated on first access.

    When full, it evicts the newer half of its entries, because frequent pieces tend to appear early.
    """

    def __init__(self, encode_fn: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode_fn

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[piece] = ids
        return ids


class _BacktrackingEncoder:
    """Encoder for individual pieces. Bytes are stored as Latin-1 characters because the automaton matches strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these same tokens. ``left`` is empty at the start of a piece."""
        get_rank = self._ranks.get
        parts = list(left + right)
        ranks = [
            get_rank(first + second, math.inf) for first, second in pairwise(parts)
        ]
        while ranks and (min_rank := min(ranks)) < math.inf:
            idx = ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx > 0:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], math.inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], math.inf)
        return parts == ([left, right] if left else [right])

    def encode(self, piece: str) -> bytes:
        byte_chars = piece.encode().decode("latin-1")
        tokens = [byte_chars] if byte_chars in self._ranks else self._search(byte_chars)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _search(self, byte_chars: str) -> list[str]:
        candidates = [""] * len(
            byte_chars
        )  # Longest untried token starting at each position
        for end, token in self._automaton.iter(byte_chars):
            candidates[end + 1 - len(token)] = token
        tokens, position = [""], 0
        while position < len(byte_chars):
            if token := candidates[position]:
                candidates[position] = self._next_shorter[token]
                if self._compatible(tokens[-1], token):
                    tokens.append(token)
                    position += len(token)
            else:
                position -= len(tokens.pop())
        return tokens[1:]


class Tokenizer:
    """BPE tokenizer defined by a vocabulary, whose token ids are merge ranks, and a pre-tokenization pattern.

    The pattern splits text into pieces, which are encoded independently. A piece that is already in the
    vocabulary becomes a single token. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __reduce__(self):
        """Serialize only the vocabulary and pattern. Each worker builds its own automaton and caches."""
        return Tokenizer, (self.ranks, self.pattern.pattern)

    @cached_property
    def _pieces(self) -> _PieceCache:
        return _PieceCache(_BacktrackingEncoder(self.ranks).encode)

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHAR_PATTERN.search(text):
            return self.pattern.findall(text, concurrent=False)
        masked = _NEWER_CHAR_PATTERN.sub(UNASSIGNED_CHAR, text)
        return [
            text[piece.start() : piece.end()] for piece in self.pattern.finditer(masked)
        ]

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        ids, tokens = id_lists.values, self._tokens_by_id
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens.take(valid_ids)), b""
        )


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE).astype(np.int32)
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers, the format training jobs read.
    With ``round_trip``, they are also decoded into the binary column ``decoded`` in the same pass.
    Rows are encoded independently, so duplicates are preserved. Other columns pass through unless overwritten.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        encoded = [broadcast_tokenizer.value.encode(text) for text in texts.to_pylist()]
        id_lists = _unpack_token_ids(encoded)
        columns = [encoded if packed else id_lists, id_lists.value_lengths()]
        return (
            [*columns, broadcast_tokenizer.value.decode(id_lists)]
            if round_trip
            else columns
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_batch_udf_columns(
        docs,
        sanitize_text(),
        encode_batch,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, either an array or packed binary, into the column ``decoded``.

    The result is binary because a slice of token ids can end in the middle of a character. A null or empty
    ``token_ids`` decodes to empty bytes. One that contains a null, unknown or truncated id decodes to null.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.col("token_ids")
    if packed := isinstance(df.schema["token_ids"].dataType, BinaryType):
        unknown_id = F.lit(b"\xff" * TOKEN_ID_DTYPE.itemsize)
        ids = F.when(
            F.length(ids) % TOKEN_ID_DTYPE.itemsize != 0, unknown_id
        ).otherwise(F.coalesce(ids, F.lit(b"")))
    else:
        ids = F.coalesce(ids, F.array())

    def decode_batch(values: pa.Array) -> ColumnBatch:
        return [
            broadcast_tokenizer.value.decode(
                _unpack_token_ids(values.to_pylist()) if packed else values
            )
        ]

    return with_batch_udf_columns(df, ids, decode_batch, "decoded binary")
