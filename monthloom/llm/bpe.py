"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A regex splits each text into pre-tokens. A pre-token that is already in the vocabulary takes one
lookup in a minimal perfect hash table. Any other is merged from its bytes using a linked list and
a heap of adjacent pairs, which takes O(n log n) time for a pre-token of n bytes.

No function here shuffles. Each processes rows independently, regardless of ids or duplicates,
preserves other columns unless they share an output's name, and returns no rows for empty input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.llm.perfect_hash import PerfectHashTable
from monthloom.llm.texts import CHUNK_BYTES, WordCache, apply_arrow_udf, utf8_bytes
from monthloom.llm.vocabulary import read_ranks

# Pre-tokenization pattern of the published 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_NO_PART = -1


class Codec:
    """Encodes text to token ids and decodes them. Special tokens are not supported."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = PerfectHashTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        ids = range(max(tokens_by_id) + 1)
        self._tokens = pa.array(map(tokens_by_id.get, ids), pa.binary())
        self._byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        # Both tables are indexed by token id and end with an empty sentinel entry for _NO_PART.
        self._packed = [*(rank.to_bytes(_ID_BYTES, "little") for rank in ids), b""]
        self._joins: list[dict[int, int]] = [{} for _ in self._packed]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._joins[ranks[token[:split]]][ranks[token[split:]]] = rank

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Codec:
        """Load a tokenizer from the ranks in a ``.tiktoken`` file."""
        return cls(read_ranks(path), pattern)

    def pack(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian 32-bit token ids, reading invalid bytes as U+FFFD."""
        decoded = text.decode(errors="replace")
        newer_chars = (
            [] if text.isascii() else list(filter(_is_newer_unicode_char, set(decoded)))
        )
        if len(text) <= CHUNK_BYTES and not newer_chars:
            pre_tokens = self._pattern.findall(decoded, concurrent=False)
        else:
            masked = decoded.translate(
                dict.fromkeys(map(ord, newer_chars), "\N{BLACK SQUARE}")
            )
            pre_tokens = (
                decoded[slice(*m.span())] for m in self._pattern.finditer(masked)
            )
        packed = bytearray()
        for ids in map(self._memo.__getitem__, pre_tokens):
            packed += ids
        return bytes(packed)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        return _unpack_token_ids([self.pack(text) for text in texts.to_pylist()])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the packed ids of each UTF-8 text and the bytes that those ids decode to."""
        packed = [self.pack(text) for text in texts.to_pylist()]
        columns = [
            pa.array(packed, pa.binary()),
            self.decode(_unpack_token_ids(packed)),
        ]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._pack_pre_token)

    def _pack_pre_token(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        rank = self._ranks.get(data)
        return self._packed[rank] if rank >= 0 else self._merge(data)

    def _merge(self, data: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        # Parts are indexed by their first byte's offset. One sentinel marks both ends of the list.
        merges, size = self._joins, len(data)
        parts = [*map(self._byte_ranks.__getitem__, data), _NO_PART]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            rank * size + start
            for start in range(size - 1)
            if (rank := merges[parts[start]].get(parts[start + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            right = next_pos[start]
            if merges[parts[start]].get(parts[right]) != rank:
                continue
            parts[start], parts[right] = rank, _NO_PART
            before, after = prev_pos[start], next_pos[right]
            next_pos[start], prev_pos[after] = after, start
            if (pair_rank := merges[rank].get(parts[after])) is not None:
                heappush(heap, pair_rank * size + start)
            if (pair_rank := merges[parts[before]].get(rank)) is not None:
                heappush(heap, pair_rank * size + before)
        return b"".join(map(self._packed.__getitem__, parts))


def encode(docs: DataFrame, tokenizer: Codec) -> DataFrame:
    """Add ``token_ids``, the ids of each full text. Null and empty texts get an empty array."""
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    ids = apply_arrow_udf(
        spark,
        lambda texts: tokenizer_bc.value.encode(texts),
        "array<int>",
        utf8_bytes(),
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, tokenizer: Codec) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null for a null list or an unknown id.

    The column is binary because a partial token sequence may end inside a multi-byte character.
    """
    spark = encoded.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    ids = F.col("token_ids")
    decoded = apply_arrow_udf(
        spark, lambda id_lists: tokenizer_bc.value.decode(id_lists), "binary", ids
    )
    return encoded.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, tokenizer: Codec) -> DataFrame:
    """Encode and decode each full text in one pass, treating null as empty.

    Adds ``packed_ids`` (little-endian unsigned 32-bit integers, the layout that training loaders
    memory-map), the token count ``n_tokens``, and the ``decoded`` bytes.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    ddl = "packed_ids binary, decoded binary"
    result = apply_arrow_udf(
        spark, lambda texts: tokenizer_bc.value.round_trip(texts), ddl, utf8_bytes()
    )
    return docs.withColumns(
        {
            "packed_ids": result["packed_ids"],
            "n_tokens": (F.octet_length(result["packed_ids"]) / _ID_BYTES).cast("long"),
            "decoded": result["decoded"],
        }
    )


@cache
def _is_newer_unicode_char(character: str) -> bool:
    """Return whether ``regex`` classifies the character as a letter or number but Arrow does not.

    The ``regex`` module uses a newer Unicode release than Arrow and common tokenizers, which
    treat such a character as a symbol when splitting.
    """
    is_arrow_alnum = pc.utf8_is_alnum(character).as_py()
    return not is_arrow_alnum and regex.match(r"[\p{L}\p{N}]", character) is not None


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = accumulate((len(ids) // _ID_BYTES for ids in packed), initial=0)
    ids = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
