"""Linear-time counting of greedy longest-match WordPiece tokens, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie with
failure links that are followed when the next byte has no edge. The paper stores the tokens emitted
on each failure transition (the failure pops); this implementation stores only their count.
"""

from __future__ import annotations

import re
import string
import struct
from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthloom.llm.texts import WordCache, apply_arrow_udf, pieces, utf8_bytes
from monthloom.llm.vocabulary import read_lines, read_ranks

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_PUNCTUATION = re.escape(string.punctuation).encode()
_WORD_PATTERN = re.compile(b"[%b]|[^%b]+" % (_PUNCTUATION, _PUNCTUATION))
_PACKED_COUNTS = struct.Struct("=3i")


class PieceCounter:
    """Counts WordPiece tokens, given vocabularies of word-initial and continuation tokens."""

    def __init__(
        self, initial_tokens: Iterable[bytes], continuations: Iterable[bytes]
    ) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, vocabulary in (
            (_WORD_START, initial_tokens),
            (_INSIDE_WORD, continuations),
        ):
            for token in vocabulary:
                node = root
                for byte in token:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self._failure, self._popped = _build_failure_links(children, terminal_nodes)
        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }

    @classmethod
    def from_piece_list(cls, path: str | Path) -> PieceCounter:
        """Load a vocabulary with one token per line, where ``##`` marks continuation tokens."""
        tokens = read_lines(path)
        continuations = [token[2:] for token in tokens if token.startswith(b"##")]
        return cls(
            [token for token in tokens if not token.startswith(b"##")], continuations
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> PieceCounter:
        """Load a ``.tiktoken`` vocabulary, where tokens with a leading space only start words."""
        tokens = read_ranks(path)
        continuations = [token for token in tokens if not token.startswith(b" ")]
        return cls([token.removeprefix(b" ") for token in tokens], continuations)

    def count_word(self, word: bytes) -> int | None:
        """Return the token count of a non-empty word, or None if greedy matching fails."""
        get_child = self._edges.get
        failure = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                count = count + pop_counts[node]
                node = failure[node]
                if node == _NOWHERE:
                    return None
            node = child
        while node != _INSIDE_WORD:
            count = count + pop_counts[node]
            node = failure[node]
            if node == _NOWHERE:
                return None
        return count

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``COUNT_COLUMNS`` for each UTF-8 text."""
        counts = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
        get_counts = self._memo.__getitem__
        for row, text in enumerate(texts.to_pylist()):
            for chunk in pieces(text):
                packed = np.frombuffer(
                    b"".join(map(get_counts, chunk.split())), np.int32
                )
                counts[:, row] += packed.reshape(-1, len(COUNT_COLUMNS)).sum(axis=0)
        return pa.StructArray.from_arrays(list(counts), COUNT_COLUMNS)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_run)

    def _count_run(self, segment: bytes) -> bytes:
        n_words = n_tokens = n_unknown = 0
        for match in _WORD_PATTERN.finditer(segment):
            count = self.count_word(match[0])
            n_words = n_words + 1
            n_tokens = n_tokens + (count or 1)
            n_unknown = n_unknown + (count is None)
        return _PACKED_COUNTS.pack(n_words, n_tokens, n_unknown)


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Word
    length is unlimited. A word that cannot be tokenized counts as one unknown token. Null and empty
    texts have zero counts, duplicate rows and rows without an id are counted like any other,
    existing columns with these names are overwritten, and empty input produces empty output.
    """
    spark = docs.sparkSession
    counter_bc = spark.sparkContext.broadcast(counter)
    ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = apply_arrow_udf(
        spark, lambda texts: counter_bc.value.count_texts(texts), ddl, utf8_bytes()
    )
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each trie node's failure link and the number of tokens emitted by following it."""
    failure = [_NOWHERE] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pop_counts[node] = _INSIDE_WORD, 1
                continue
            fallback = failure[parent]
            count = pop_counts[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, count = failure[fallback], count + pop_counts[fallback]
            if fallback != _NOWHERE:
                failure[node], pop_counts[node] = children[fallback][byte], count
    return failure, pop_counts
