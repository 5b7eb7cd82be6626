"""A small causal self-attention language model over subword ids, in numpy.

Subwords fall into classes: frequent ones have one each, and the rest share a few. The
model predicts the next class from the last two and from what one attention head
gathers over the context. Within its class, a subword has its share among those after
the last class. Texts are read in overlapping windows, and each token is scored in one of them.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken

from tipoff.llm.wordbytes import LOWER, NOT_SPACE, Words

#: Positions of a window, and those at its start that only give context to the others.
WINDOW, CONTEXT = 64, 16
CLASSES, SHARED_CLASSES, WIDTH = 128, 16, 16
#: Pairs of classes, the most frequent ones, that have class scores of their own.
PAIRS = 4096
#: Windows worked on together.
BATCH = 64
#: Count that each subword has before any is seen.
SMOOTHING = 0.1
#: Tokens that a wider context's rates weigh in a narrower one's.
WEIGHT = 10.0

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Subword ids of words, each with a space before it. The id after the last rank ends a text."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines()) if piece}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = self.encoding.n_vocab
        #: Whether an id begins a word or ends the text.
        self.begins = np.zeros(self.end + 1, bool)
        self.begins[[i for piece, i in ranks.items() if piece[:1] == b" "] + [self.end]] = True

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, an end after each; where each text's begin; and where each word and end begins. A-Z count as a-z."""
        inside = NOT_SPACE[words.data]
        letters = LOWER[words.data[inside]]
        number = np.repeat(np.arange(1, len(words.starts) + 1), np.diff(np.append((np.cumsum(inside) - inside)[words.starts], len(letters))))
        spaced = np.full(len(letters) + len(words.starts), 0x20, np.uint8)
        spaced[np.arange(len(letters)) + number] = letters
        text = spaced.tobytes().decode()
        ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        heads = np.flatnonzero(self.begins[ids])
        if len(heads) != len(words.starts):  # other white space within words can join them
            own = [self.encoding.encode_ordinary(f" {w}") for w in text[1:].split(" ")]
            ids = np.array([i for o in own for i in o], np.int64)
            heads = np.cumsum([0, *map(len, own)])[:-1]
        ends = np.append(heads, len(ids))[words.first[1:]]
        texts = np.arange(len(ends))
        offsets = np.concatenate([[0], ends + texts + 1])
        heads = np.concatenate([heads + words.text_of_word(), offsets[1:] - 1])
        return np.insert(ids, ends, self.end), offsets, np.sort(heads)


@lru_cache(maxsize=1)
def subwords(rank_file: bytes) -> Subwords:
    """A worker reads the vocabulary once."""
    return Subwords(rank_file)


@dataclass
class AttentionModel:
    """``state`` of the last two classes gives the row of class scores in ``after``; ``share`` goes by last class and subword.

    The first ``heads`` classes are those that begin a word or end the text. The attention
    head has queries, keys and values by class, and a bias by distance.
    """

    classes: np.ndarray
    heads: int
    share: np.ndarray
    state: np.ndarray
    after: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    out: np.ndarray
    near: np.ndarray
    #: Logarithm of the share of each class among the first subwords of words.
    kinds: np.ndarray

    def attend(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of earlier positions, and what they bring, for windows of classes."""
        weights = self.query[classes] @ self.key[classes].transpose(0, 2, 1)
        distance = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        weights += np.where(distance >= 0, self.near[np.maximum(distance, 0)], np.float32(-1e9))
        np.exp(weights, out=weights)
        weights /= weights.sum(2, keepdims=True)
        return weights, weights @ self.value[classes]

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the logarithms of its probability and of that of any token that begins a word or ends the text."""
        classes = self.classes[ids]
        earlier, before = preceding(classes, offsets, self.classes[-1])
        state = self.state[earlier * CLASSES + before]
        chance, head = self.share[before, ids], np.empty(len(ids), np.float32)
        start, size, skip, _ = windows(offsets)
        padded = np.concatenate([before, np.zeros(WINDOW, before.dtype)])
        position = np.arange(WINDOW)
        for i in range(0, len(start), BATCH):
            rows = slice(i, i + BATCH)
            at = start[rows, None] + position
            _, brought = self.attend(padded[at])
            scored = (position >= skip[rows, None]) & (position < size[rows, None])
            at = at[scored]
            scores = brought[scored] @ self.out
            scores += self.after[state[at]]
            right = scores[np.arange(len(scores)), classes[at]]
            np.exp(scores, out=scores)
            total = np.log(scores.sum(1))
            chance[at] += right - total
            head[at] = np.log(scores[:, : self.heads].sum(1)) - total
        return chance, head


def word_chances(model: AttentionModel, coder: Subwords, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, and for each text's end after its words, two natural logarithms.

    The first is of its probability: its subwords count given that a word begins, and with the chance
    that it ends there, so all words and the end add up to 1. The second tells how much
    likelier the context makes words of its kind, those whose first subword is of one class.
    """
    ids, offsets, heads = coder.encode(words)
    chance, head = model.score(ids, offsets)
    own = np.add.reduceat(chance.astype(np.float64), heads) - head[heads]
    own[:-1] += np.where(ids[heads[:-1]] == coder.end, 0, head[heads[1:]])
    classes = model.classes[ids]
    _, before = preceding(classes, offsets, model.classes[-1])
    first = ids[heads]
    kind = chance[heads] - model.share[before[heads], first] - head[heads] - model.kinds[classes[heads]]
    return own, kind


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, size, positions for context only, and text of each window."""
    length = np.diff(offsets)
    count = 1 + np.maximum(0, -(-(length - WINDOW) // (WINDOW - CONTEXT)))
    text = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = number * (WINDOW - CONTEXT)
    return offsets[text] + start, np.minimum(length[text] - start, WINDOW), np.where(number > 0, CONTEXT, 0), text


def sort_classes(counts: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, int]:
    """Class of each subword, those that begin words first, and how many these are."""
    order = np.argsort(-counts, kind="stable")
    own = CLASSES - SHARED_CLASSES
    classes = np.empty(len(counts), np.int64)
    classes[order[:own]] = np.arange(own)
    depth = np.minimum(np.log2(np.arange(len(order) - own) / 32 + 1), SHARED_CLASSES // 2 - 1).astype(int)
    classes[order[own:]] = own + 2 * depth + begins[order[own:]]
    begin = np.zeros(CLASSES, bool)
    begin[classes[begins]] = True
    new = np.empty(CLASSES, np.int64)
    new[np.argsort(~begin, kind="stable")] = np.arange(CLASSES)
    return new[classes], int(begin.sum())


@dataclass
class Tables:
    """Counts of all training texts: of each subword, of subwords by the last class, and of classes by the last two."""

    counts: np.ndarray
    share: np.ndarray
    triples: np.ndarray


def places(ids: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where each subword counts in ``share`` and in ``triples``, which stand one after the other."""
    seen = classes[ids]
    earlier, before = preceding(seen, offsets, classes[-1])
    return np.concatenate([before * len(classes) + ids, CLASSES * len(classes) + (earlier * CLASSES + before) * CLASSES + seen])


def tables(counts: np.ndarray, placed: np.ndarray) -> Tables:
    """``placed`` has how often each of the ``places`` occurs."""
    cut = CLASSES * len(counts)
    return Tables(counts, placed[:cut].reshape(CLASSES, -1), placed[cut:].reshape(CLASSES, CLASSES, CLASSES))


#: Arrays that steps change.
LEARNED = ("query", "key", "value", "out", "near")


class Steps:
    """Takes steps down the slopes of a model's arrays, each by its own mean and size so far."""

    def __init__(self, model: AttentionModel):
        self.model, self.taken = model, 0
        self.mean, self.square = ({n: np.zeros_like(getattr(model, n)) for n in LEARNED} for _ in "ab")

    def take(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.taken += 1
        for name, slope in slopes.items():
            self.mean[name] = 0.9 * self.mean[name] + 0.1 * slope
            self.square[name] = 0.99 * self.square[name] + 0.01 * slope**2
            scaled = self.mean[name] / (1 - 0.9**self.taken) / (np.sqrt(self.square[name] / (1 - 0.99**self.taken)) + 1e-6)
            getattr(self.model, name)[...] -= (rate * scaled).astype(np.float32)


def train(ids: np.ndarray, offsets: np.ndarray, begins: np.ndarray, known: Tables | None = None, steps: int = 400, seed: int = 5) -> AttentionModel:
    """Take first steps on the subwords of some texts; ``begins`` tells for each id whether it begins a word or ends a text.

    ``known`` has the counts of all texts; without it, these texts are all.
    """
    counts = known.counts if known else np.bincount(ids, minlength=len(begins))
    classes, heads = sort_classes(counts, begins)
    if known is None:
        known = tables(counts, np.bincount(places(ids, offsets, classes), minlength=CLASSES * len(counts) + CLASSES**3))
    smooth = counts + SMOOTHING
    alone = smooth / np.bincount(classes, smooth, minlength=CLASSES)[classes]
    share = known.share.astype(np.float32)
    for row, total in zip(share, known.triples.sum(0)):
        row[:] = np.log((row + WEIGHT * alone) / (total[classes] + WEIGHT))
    state, after = class_scores(known.triples)
    kinds = np.bincount(classes[begins], counts[begins], minlength=CLASSES) + 0.5
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    head = [draw(CLASSES, WIDTH) for _ in range(3)]
    model = AttentionModel(classes, heads, share, state, after, *head, draw(WIDTH, CLASSES) * np.float32(0.1), np.zeros(WINDOW, np.float32), np.log(kinds / kinds.sum()))
    seen = classes[ids]
    earlier, before = preceding(seen, offsets, classes[-1])
    start, size, _, _ = windows(offsets)
    full, taken = start[size == WINDOW], Steps(model)
    for step in range(1, steps + 1 if len(full) else 1):
        at = rng.choice(full, 2 * BATCH)[:, None] + np.arange(WINDOW)
        slopes = gradients(model, before[at], state[earlier[at] * CLASSES + before[at]], seen[at], np.ones(at.shape, bool))
        taken.take(slopes, 0.02 * (1 - step / (steps + 1)))
    return model


def go_through(steps: Steps, ids: np.ndarray, offsets: np.ndarray, rng: np.random.Generator, rate: float = 0.002) -> int:
    """Take steps on all windows of some texts, so that each subword is learned from once; returns how many those are."""
    model = steps.model
    seen = model.classes[ids]
    earlier, before = preceding(seen, offsets, model.classes[-1])
    start, size, skip, _ = windows(offsets)
    position = np.arange(WINDOW)
    order = rng.permutation(len(start))
    for i in range(0, len(order), 2 * BATCH):
        own = order[i : i + 2 * BATCH]
        at = np.minimum(start[own, None] + position, len(ids) - 1)
        learned = (position >= skip[own, None]) & (position < size[own, None])
        steps.take(gradients(model, before[at], model.state[earlier[at] * CLASSES + before[at]], seen[at], learned), rate)
    return len(ids)


def preceding(classes: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the last token but one and of the last one; a text begins as if after two ends."""
    first = offsets[:-1]
    before = np.concatenate([[end], classes])[:-1]
    before[first] = end
    earlier = np.concatenate([[end], before])[:-1]
    earlier[first] = end
    return earlier, before


def class_scores(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row for each pair of last classes, and each row's log-probabilities of the next class.

    The first rows go by the last class alone; frequent pairs have rows of their own, smoothed towards those.
    """
    pairs = triples.sum(0)
    single = (pairs.sum(0) + 0.5) / (pairs.sum() + CLASSES / 2)
    by_last = (pairs + WEIGHT * single) / (pairs.sum(1, keepdims=True) + WEIGHT)
    own = np.argsort(-triples.sum(2).ravel(), kind="stable")[:PAIRS]
    state = np.arange(CLASSES**2) % CLASSES
    state[own] = CLASSES + np.arange(PAIRS)
    frequent = triples.reshape(-1, CLASSES)[own]
    by_pair = (frequent + WEIGHT * by_last[own % CLASSES]) / (frequent.sum(1, keepdims=True) + WEIGHT)
    return state, np.log(np.concatenate([by_last, by_pair])).astype(np.float32)


def gradients(model: AttentionModel, context: np.ndarray, state: np.ndarray, following: np.ndarray, learned: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean negative log-likelihood of the following classes at the positions ``learned``."""
    weights, brought = model.attend(context)
    n = context.size
    scores = np.exp(brought.reshape(n, WIDTH) @ model.out + model.after[state.ravel()])
    scores /= scores.sum(1, keepdims=True)
    scores[np.arange(n), following.ravel()] -= 1
    scores *= learned.reshape(n, 1) / np.float32(learned.sum())
    one_hot = np.zeros((n, CLASSES), np.float32)
    one_hot[np.arange(n), context.ravel()] = 1
    by_class = lambda x: one_hot.T @ x.reshape(n, -1)
    to_brought = (scores @ model.out.T).reshape(brought.shape)
    to_weights = to_brought @ model.value[context].transpose(0, 2, 1)
    to_scores = weights * (to_weights - (to_weights * weights).sum(2, keepdims=True))
    distance = (np.arange(WINDOW)[:, None] - np.arange(WINDOW)).clip(0)
    return {
        "query": by_class(to_scores @ model.key[context]),
        "key": by_class(to_scores.transpose(0, 2, 1) @ model.query[context]),
        "value": by_class(weights.transpose(0, 2, 1) @ to_brought),
        "out": brought.reshape(n, WIDTH).T @ scores,
        "near": np.bincount(distance.ravel(), to_scores.sum(0).ravel(), minlength=WINDOW),
    }
