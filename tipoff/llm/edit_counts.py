"""Token counts of documents that stay right under edits, without encoding them anew.

A document's text is cut into pre-tokens, which the tokenizer encodes one by one. A
tree over runs of pre-tokens holds sums of characters and tokens. An edit finds its place by
the character sums; only the pre-tokens that it touches are encoded again, from two
characters before it to where the old cuts hold again, and the sums above them updated.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token on which its end may depend.
CONTEXT = 2
#: Pre-tokens in a leaf of a new tree.
LEAF = 64
#: Distinct pre-tokens whose counts a worker remembers.
REMEMBERED = 500_000


class TokenCounter:
    """Tokens of single pre-tokens under one vocabulary, remembered."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines()) if piece}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    split = staticmethod(regex.compile(PATTERN).findall)
    next = staticmethod(regex.compile(PATTERN).match)

    def tokens(self, pieces: list[str]) -> list[int]:
        known = self.known
        new = [p for p in set(pieces) if p not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(pieces))
            known.update((p, len(self.encoding.encode_ordinary(p))) for p in new)
        return list(map(known.__getitem__, pieces))


class TokenTree:
    """Pre-tokens of one document under a tree of (characters, tokens) sums.

    Node 1 has the sums of all; node i has the children 2i and 2i + 1.
    """

    def __init__(self, text: str, counter: TokenCounter):
        self.counter, self.encoded = counter, 0
        pieces = counter.split(text)
        self._build(pieces, self._count(pieces))

    def _count(self, pieces: list[str]) -> list[int]:
        self.encoded += len(pieces)
        return self.counter.tokens(pieces)

    def _build(self, pieces: list[str], sizes: list[int]) -> None:
        self.leaves = [(pieces[i : i + LEAF], sizes[i : i + LEAF]) for i in range(0, len(pieces), LEAF)] or [([], [])]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i in range(len(self.leaves)):
            self._sum_leaf(i)
        for i in range(self.width - 1, 0, -1):
            self._sum_node(i)

    def _sum_leaf(self, leaf: int) -> None:
        pieces, sizes = self.leaves[leaf]
        self.chars[self.width + leaf], self.tokens[self.width + leaf] = sum(map(len, pieces)), sum(sizes)

    def _sum_node(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where that leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters ``start:end``; both are cut to the document."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, at = self.find(max(0, start - CONTEXT))
        pieces, kept = self.leaves[first][0], 0
        while kept < len(pieces) and at + len(pieces[kept]) <= start - CONTEXT:
            at += len(pieces[kept])
            kept += 1

        cuts, last, read = {at: (first, kept)}, first, at  # old cuts by character, as far as leaves have been read

        def read_leaf(skip: int = 0) -> str:
            nonlocal read
            own = self.leaves[last][0][skip:]
            for i, piece in enumerate(own, skip + 1):
                read += len(piece)
                cuts[read] = (last, i)
            return "".join(own)

        old = read_leaf(kept)
        while read < end:
            last += 1
            old += read_leaf()
        body = old[: start - at] + text + old[end - at :]
        moved = len(text) - (end - start)
        found, cursor, edited = [], 0, start - at + len(text)
        while cursor < edited or at + cursor - moved not in cuts:
            match = self.counter.next(body, cursor)
            if match.end() > len(body) - CONTEXT and last + 1 < len(self.leaves):
                last += 1
                body += read_leaf()
            else:
                found.append(match[0])
                cursor = match.end()
        stop, index = cuts[at + cursor - moved]
        own, sizes = self.leaves[first]
        rest, rest_sizes = self.leaves[stop]
        self.leaves[first] = (own[:kept] + found + rest[index:], sizes[:kept] + self._count(found) + rest_sizes[index:])
        for leaf in range(first + 1, stop + 1):
            self.leaves[leaf] = ([], [])
        if len(self.leaves[first][0]) > 16 * LEAF:
            self._build([p for own, _ in self.leaves for p in own], [n for _, own in self.leaves for n in own])
            return
        nodes = set()
        for leaf in range(first, stop + 1):
            self._sum_leaf(leaf)
            nodes.add((self.width + leaf) // 2)
        while nodes := {n for n in nodes if n}:
            for node in nodes:
                self._sum_node(node)
            nodes = {n // 2 for n in nodes}


@lru_cache(maxsize=1)
def _counter(rank_file: bytes) -> TokenCounter:
    return TokenCounter(rank_file)


def load(spark: SparkSession, rank_file: str) -> Broadcast:
    """The rank file for all executors: the file of one vocabulary, whose size doesn't depend on the texts."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def count_edited(text: Column | str, edits: Column | str, ranks: Broadcast) -> Column:
    """(n_tokens, edited_tokens, encoded) of each text before and after its edits.

    ``edits`` is an array of (start, end, text), applied one after another; each replaces
    the characters ``start:end`` of the text as the edits before it left it. ``encoded``
    counts the pre-tokens that the edits had encoded. A null text is empty; null
    edits are none, and a null replacement deletes.
    """

    @F.arrow_udf("struct<n_tokens:long,edited_tokens:long,encoded:long>")
    def counted(texts: pa.Array, edits: pa.Array) -> pa.Array:
        counter, out = _counter(ranks.value), []
        for text, own in zip(texts.to_pylist(), edits.to_pylist()):
            tree = TokenTree(text or "", counter)
            before, encoded = tree.total, tree.encoded
            for e in own or ():
                if e is not None:
                    tree.edit(e["start"] or 0, e["end"] or 0, e["text"] or "")
            out.append((before, tree.total, tree.encoded - encoded))
        columns = list(zip(*out)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_tokens", "edited_tokens", "encoded"])

    return counted(text, edits)
