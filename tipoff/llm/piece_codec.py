"""Encode texts with a SentencePiece vocabulary, and decode them again.

A text is cut into marked words: runs of the space mark with what follows. Distinct
words are sorted, which makes neighbours share prefixes, and are walked like a trie,
depth first. The forward pass keeps for every prefix its last piece and where that
begins, and takes up again at the prefix which a word shares with the one before.

The vocabulary merges pairs by rank. There, a prefix has exactly one segmentation
whose neighbouring pieces would not have merged otherwise. The forward step therefore
looks for the one last piece that agrees with the piece before it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.wordbytes import slices, utf8

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Distinct words whose pieces a task remembers between slices of texts.
REMEMBERED = 100_000
#: Slices of texts whose new words are sorted together; more words share longer prefixes.
TOGETHER = 8
#: Pairs of pieces of which it remembers whether they stay apart.
MOST_PAIRS = 200_000
#: Texts that are decoded at once.
DECODED = 100
#: Ranks of merges that don't exist, and of single characters, which are there from the start.
NEVER, ALWAYS = float("-inf"), float("inf")


def marked_words(text: str | None) -> list[str]:
    return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []


class _Apart(dict):
    """Whether two neighbouring pieces stay apart when their text is encoded, worked out when first asked."""

    def __init__(self, rank: dict[str, float]):
        super().__init__()
        self.rank = rank
        #: The two pieces that each longer piece is merged from.
        self.halves: dict[str, tuple[str, str]] = {}

    def merged_from(self, piece: str) -> tuple[str, str] | None:
        """Join the best-ranked neighbours until two parts are left; None if that never gives the piece."""
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        """Take back the merges next to the border, latest first: had its two sides ranked better than any, they would have merged."""
        if len(self) > MOST_PAIRS:
            self.clear()
        (left, right), rank = pair, self.rank
        taken_back, first = NEVER, False
        while True:
            across = rank.get(left + right, NEVER)
            # Of equal ranks, the merge further left comes first.
            if across > taken_back or first and across == taken_back:
                break
            scores = [rank[x] if len(x) > 1 else ALWAYS for x in (left, right)]
            if scores == [ALWAYS, ALWAYS]:
                self[pair] = True
                return True
            first = scores[1] <= scores[0]
            taken_back, piece = min(scores), right if first else left
            halves = self.halves.get(piece) or self.merged_from(piece)
            if halves is None:
                break
            self.halves[piece] = halves
            if first:
                right = halves[0]
            else:
                left = halves[1]
        self[pair] = False
        return False


class PieceCodec:
    """Pieces of one model file, given as its bytes."""

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        ids = range(model.get_piece_size())
        text = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        silent = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        plain = [i for i in ids if not (i in silent or model.is_byte(i) or model.is_unused(i))]
        self.ids = {text[i]: i for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        if any(MARK in p.lstrip(MARK) or ("\n" in p and len(p) > 1) for p in self.ids):
            raise ValueError("the vocabulary has pieces that go on over a space or a line end")
        self.apart = _Apart({text[i]: model.get_score(i) for i in plain})
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        #: What each piece adds to a text.
        self.written = pa.array([byte_of.get(i) or (b"" if i in silent else text[i].replace(MARK, " ").encode()) for i in ids], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        """Start with no known words."""
        #: Number of each known word; a new one gets the next.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        #: Pieces of all known words, and where those of each number begin and how many they are.
        self.pieces, self.begins, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the new words in sorted order, sharing the forward pass over common prefixes."""
        words = list(islice(self.known, len(self.sizes), None))
        order = sorted(range(len(words)), key=words.__getitem__)
        last: list[str] = [""]
        before, ids, apart, longest = "", self.ids, self.apart, self.longest
        pieces: list[int] = []
        ends = [0]
        for word in map(words.__getitem__, order):
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Mostly the piece before grows by the character, or the character begins one.
                newest = last[-1]
                start = end - 1 - len(newest)
                piece = word[start:end]
                if piece not in ids or start and not apart[last[start], piece]:
                    piece = word[end - 1]
                    if end > 1 and not apart[newest, piece]:
                        for start in range(max(0, end - longest), end - 1):
                            piece = word[start:end]
                            if piece in ids and (not start or apart[last[start], piece]):
                                break
                        else:
                            raise ValueError(f"no segmentation of {word[:end]!r}")
                last.append(piece)
            before, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end -= len(last[end])
            for piece in reversed(found):
                if piece in ids:
                    pieces.append(ids[piece])
                else:
                    pieces.extend(self.bytes[b] for b in piece.encode())
            ends.append(len(pieces))
        at = np.argsort(np.array(order, np.int64))
        self.begins = np.concatenate([self.begins, np.array(ends, np.int64)[at] + len(self.pieces)])
        self.sizes = np.concatenate([self.sizes, np.diff(ends)[at]])
        self.pieces = np.concatenate([self.pieces, np.array(pieces, np.int32)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text, in bounded memory: some slices of texts after others. A null or empty text has none."""
        found, sizes, parts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], list(slices(utf8(texts)[1]))
        for i in range(0, len(parts), TOGETHER):
            if len(self.known) > REMEMBERED:
                self.forget()
            numbers, lengths = [], []
            for text in texts[parts[i].start : parts[min(i + TOGETHER, len(parts)) - 1].stop]:
                words = marked_words(text.as_py())
                numbers.append(np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)))
                lengths.append(len(words))
            self.learn()
            words = np.concatenate(numbers)
            own = self.sizes[words]
            total = np.concatenate([[0], np.cumsum(own)])
            found.append(self.pieces[np.repeat(self.begins[words] - total[:-1], own) + np.arange(total[-1])])
            sizes.append(np.diff(total[np.concatenate([[0], np.cumsum(lengths)])]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(found)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of piece ids; control pieces have none, and broken UTF-8 becomes U+FFFD. Null stays null."""
        texts: list[str | None] = []
        for i in range(0, len(ids), DECODED):
            own = ids[i : i + DECODED]
            ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(own), 0).to_numpy()]))
            _, offsets, data = self.written.take(own.flatten()).buffers()
            data, at = memoryview(data or b""), np.frombuffer(offsets, np.int64)[ends].tolist()
            texts.extend(str(data[a:b], "utf-8", "replace").removeprefix(" ") if valid else None for a, b, valid in zip(at, at[1:], own.is_valid().to_pylist()))
        return pa.array(texts, pa.string())


def load(spark: SparkSession, model_file: str) -> Broadcast:
    """The model file for all executors: the file of one vocabulary, whose size doesn't depend on the texts."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column | str, model: Broadcast) -> Column:
    """Piece ids of each text under a loaded model."""

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model.value)  # each task has its own, and gives its memory back at the end
        for texts in batches:
            yield codec.encode(texts)

    return F.arrow_udf(encoded, "array<int>")(text)


def decode(ids: Column | str, model: Broadcast) -> Column:
    """Text of each list of piece ids; null stays null."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model.value)
        for lists in batches:
            yield codec.decode(lists)

    return F.arrow_udf(decoded, "string")(ids)
