"""A language model by logistic mixing of hashed-context bit predictors.

Words are spelled as bits: each byte in a prefix code with short codes for
frequent bytes, and a space after each word. Several predictors give each bit's
odds, each from counts kept under a hash of its own context:

- the one, two or four bytes before, within the word;
- the word so far;
- the word so far in documents of the same *topic*, a hash of the document's most
  frequent word, which mostly tells its language.

A gate picks a set of weights by how well the longest contexts are known; the
weighted sum of the odds' logarithms gives the mixed odds. The weights are
learned online, block by block, each block being scored before it is learned
from, and a last stage refines the mixed odds by the rates seen so far.

No context reaches beyond the word and the topic. A word's cost is therefore the
same wherever it stands in documents of one topic, and is worked out once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

TOPICS = 32
PREDICTORS = 5
#: Predictors from this one on have the word so far as their context.
LONG = 3
#: Slots for the counts of one predictor, as a power of two.
SLOT_BITS = 20
GATES = 8 * 8
STAGES = 64
LIMIT = 12.0
#: Bits of words that are mixed at once.
BLOCK = 1 << 16
#: Words that are spelled at once; their arrays fit a processor's cache.
WORDS_MIXED = 4096


def byte_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A prefix code (Huffman) over all 256 bytes: each byte's bits as a number, and their length."""
    heap = [(int(n) * 256 + 1, b, (b,)) for b, n in enumerate(counts)]
    heapq.heapify(heap)
    codes, lengths = np.zeros(256, np.int64), np.zeros(256, np.int64)
    while len(heap) > 1:
        n, _, zeros = heapq.heappop(heap)
        m, order, ones = heapq.heappop(heap)
        for b in ones:
            codes[b] |= 1 << lengths[b]
        for b in zeros + ones:
            lengths[b] += 1
        heapq.heappush(heap, (n + m, order, zeros + ones))
    return codes, lengths


def hashed(*parts: np.ndarray | int, start: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of whole numbers, element by element, going on from the hashes in ``start``."""
    total = np.full(1, 0x9E3779B97F4A7C15, np.uint64) if start is None else start
    for part in parts:
        total = total ^ np.asarray(part).astype(np.uint64, copy=False)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(29)
    return total


class Spelling:
    """The bits of a list of words with the slots of their contexts, flattened over all bits."""

    def __init__(self, words: list[bytes], topics: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        codes, lengths = code
        text = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.int64)
        sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(text)) - starts[word]
        prefix = np.zeros(len(text), np.uint64)
        for at in range(1, int(sizes.max(initial=1))):
            here = np.flatnonzero(sizes > at) if at == 1 else here[sizes[here] > at]
            now = starts[here] + at
            prefix[now] = hashed(prefix[now - 1], text[now - 1] + 1)
        before = [np.where(place >= k, np.roll(text, k) + 1, 0) for k in (1, 2, 3, 4)]
        contexts = [
            hashed(1, before[0]),
            hashed(2, before[0], before[1]),
            hashed(3, *before),
            hashed(4, prefix),
            hashed(5, prefix, topics[word]),
        ]
        bits = lengths[text]
        byte = np.repeat(np.arange(len(text)), bits)
        depth = np.arange(len(byte)) - np.repeat(np.cumsum(bits) - bits, bits)
        # the bit set last when the code was built is the root of its tree, and comes first
        left = bits[byte] - 1 - depth
        value = codes[text][byte] >> left
        self.bit = (value & 1).astype(np.int64)
        node = ((value >> 1) | (np.int64(1) << depth)).astype(np.uint64)
        self.slots = np.empty((PREDICTORS, len(byte)), np.int64)
        self.marks = np.empty((PREDICTORS - LONG, len(byte)), np.uint8)
        for k, context in enumerate(contexts):
            found = hashed(node, start=context[byte])
            found >>= np.uint64(56 - SLOT_BITS)
            if k >= LONG:
                self.marks[k - LONG] = found.astype(np.uint8)
            found >>= np.uint64(8)
            self.slots[k] = found.view(np.int64)
        self.word = word[byte]


def claim_slots(spellings: Iterable[Spelling]) -> np.ndarray:
    """Owners of the long contexts' slots: the marks of these words' contexts, the last ones winning.

    Rare words have far more contexts than there are slots. Counts are kept only
    for contexts that frequent words have too, so that rare ones don't blur them.
    """
    owners = np.zeros((PREDICTORS - LONG, 1 << SLOT_BITS), np.uint8)
    for spelling in spellings:
        for k in range(PREDICTORS - LONG):
            owners[k][spelling.slots[LONG + k]] = spelling.marks[k]
    return owners


def count_bits(spelling: Spelling, times: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> None:
    """Add each bit of each word, ``times`` over, to ``counts`` (predictor, slot, bit)."""
    weights = times.astype(counts.dtype)[spelling.word]
    for k in range(PREDICTORS):
        weight = weights
        if k >= LONG:
            weight = weights * (owners[k - LONG][spelling.slots[k]] == spelling.marks[k - LONG])
        np.add.at(counts[k].reshape(-1), spelling.slots[k] * 2 + spelling.bit, weight)


def evidence(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of a one by pairs of counts, and how much is known, from 0 to 7."""
    odds = np.log((counts[..., 1] + 0.02) / (counts[..., 0] + 0.02)).clip(-LIMIT, LIMIT)
    return odds.astype(np.float32), np.minimum(np.log2(counts.sum(-1) + 1) / 2, 7).astype(np.int8)


def evidence_of_others(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The evidence by ``counts`` (slot, bit) less one of either bit: what a word finds in a slot besides itself."""
    return evidence(np.maximum(counts[:, None] - np.eye(2, dtype=counts.dtype), 0))


class Mixer:
    """Counts of all predictors, the mixing weights, and the last stage's rates."""

    def __init__(self, counts: np.ndarray, owners: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        self.code, self.counts, self.owners = code, counts, owners
        self.odds, self.known = evidence(counts)
        self.others = None  # worked out where words are learned from
        self.weights = np.tile(np.array([0.05, 0.1, 0.15, 0.3, 0.4]), (GATES, 1))
        self.squares = np.full((GATES, PREDICTORS), 1e-3)
        middle = 1 / (1 + np.exp(-(np.arange(STAGES) + 0.5 - STAGES / 2) / 2))
        self.seen = np.stack([(1 - middle), middle], 1) * 100

    def state(self) -> dict:
        """Arrays that :meth:`restore` makes a model of; without the counts, which only learning needs."""
        return vars(self) | {"counts": None, "others": None, "weights": self.weights.astype(np.float32), "seen": self.seen.astype(np.float32)}

    @classmethod
    def restore(cls, state: dict) -> Mixer:
        model = cls.__new__(cls)
        vars(model).update(state)
        return model

    def _mix(self, spelling: Spelling, part: slice, learning: bool = False):
        slots = spelling.slots[:, part]
        if learning:  # a word must not find itself among the counts
            places = slots * 2 + spelling.bit[part]
            odds = np.stack([self.others[k][0].reshape(-1)[places[k]] for k in range(PREDICTORS)])
            known = [self.others[k][1].reshape(-1)[places[k]] for k in range(LONG, PREDICTORS)]
        else:
            odds = np.stack([self.odds[k][slots[k]] for k in range(PREDICTORS)])
            known = [self.known[k][slots[k]] for k in range(LONG, PREDICTORS)]
        for k, marks in enumerate(spelling.marks[:, part]):
            own = self.owners[k][slots[LONG + k]] == marks
            odds[LONG + k] *= own
            known[k] = known[k] * own
        gate = known[0].astype(np.int64) * 8 + known[1]
        a, b, c, d, e = (self.weights[:, k][gate] * odds[k] for k in range(PREDICTORS))
        mixed = (((a + e) + b) + (c + d)).clip(-LIMIT, LIMIT)  # another order would round scores otherwise
        stage = ((mixed * 2) + STAGES / 2).clip(0, STAGES - 1).astype(np.int64)
        first = 1 / (1 + np.exp(-mixed))
        rates = self.seen[:, 1] / self.seen.sum(1)
        return odds, gate, stage, first, (0.8 * first + 0.2 * rates[stage]).clip(1e-6, 1 - 1e-6)

    def learn(self, spelling: Spelling, times: np.ndarray, rate: float = 0.1) -> np.ndarray:
        """Read words online, each block scored and then learned from; returns how many bits each gate has read."""
        if self.others is None:
            self.others = [evidence_of_others(counts) for counts in self.counts]
        read = np.zeros(GATES)
        for start in range(0, len(spelling.bit), BLOCK):
            part = slice(start, start + BLOCK)
            odds, gate, stage, first, _ = self._mix(spelling, part, learning=True)
            bit, weight = spelling.bit[part], times[spelling.word[part]].astype(float)
            error = (bit - first) * weight
            now = np.bincount(gate, weight, GATES)
            read += now
            total = now[:, None] + 1e-9
            slope = np.stack([np.bincount(gate, error * odds[k], GATES) for k in range(PREDICTORS)], 1) / total
            self.squares += slope**2
            self.weights += rate * slope / np.sqrt(self.squares)
            self.seen += np.stack([np.bincount(stage, weight * (bit == b), STAGES) for b in (0, 1)], 1)
        return read

    def log10(self, words: list[bytes], topics: np.ndarray) -> np.ndarray:
        """The log10 probability of each word, the space after it included."""
        found = np.zeros(len(words))
        for start in range(0, len(words), WORDS_MIXED):
            part = slice(start, start + WORDS_MIXED)
            spelling = Spelling(words[part], topics[part], self.code)
            last = self._mix(spelling, slice(None))[-1]
            found[part] = np.bincount(spelling.word, np.log10(np.where(spelling.bit, last, 1 - last)), len(found[part]))
        return found
