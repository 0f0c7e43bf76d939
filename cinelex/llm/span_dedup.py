"""Remove passages that documents repeat, found by sliding runs of sentences.

Every run of consecutive sentences is hashed and joined globally. The run's
first place, by document id and position, stays; sentences that any other place
covers are removed. Long sentences are cut into parts first, by winnowing: after
the word with the smallest hash in each window of a few words. Equal passages are
so cut alike wherever they start, and no passage is long enough to escape a cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import SPACES, join_counted, map_batches, stored

#: A sentence ends at a line's end, or after . ! or ? (and closing marks) before white space.
ENDS = re.compile(rb"[.!?][\"')\]]*(?=[ \t\x0b\x0c\r])|\n")
SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
#: Sentences of more than LONG words are cut at least once in any WINDOW words. With
#: these figures every repeated passage of over 50 words holds a run that is cut alike.
LONG, WINDOW = 16, 9
#: Odd multipliers of the hashes: of characters in words, and of words in runs (twice).
OF_WORDS, OF_RUNS = 0x9E3779B97F4A7C15, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
#: Bytes of text whose words are hashed at once, and rows that are handed on at once.
AT_ONCE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class Passages:
    """Cuts texts into parts and hashes runs of parts, all words of a text at once.

    The hash of a stretch is the sum of its values times rising powers of an odd
    number, from which its place is divided out again; so each value is multiplied
    once, however many stretches it is in. Powers are kept from text to text.
    """

    def __init__(self):
        self.kept: dict[int, np.ndarray] = {}
        self.is_space = np.isin(np.arange(256), list(SPACES.encode()))

    def _powers(self, base: int, count: int) -> np.ndarray:
        if len(self.kept.get(base, ())) < count:
            steps = np.full(max(2 * count, 1 << 12), base, np.uint64)
            steps[0] = 1
            self.kept[base] = np.cumprod(steps)
        return self.kept[base]

    def _stretches(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
        count = len(values) + 1
        sums = np.zeros(count, np.uint64)
        np.cumsum(values * self._powers(base, count)[: count - 1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._powers(pow(base, -1, 1 << 64), count)[starts])

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word, whatever the case of A-Z."""
        found, at = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)], 0
        while at < len(text):
            cut = SPACE.search(text, at + AT_ONCE)
            end = cut.end() if cut else len(text)
            codes = np.frombuffer(text[at:end].lower(), np.uint8)
            edges = np.flatnonzero(np.diff(self.is_space[codes], prepend=True, append=True))
            starts, ends = edges[::2], edges[1::2]
            found.append((starts + at, ends + at, self._stretches(codes + np.uint64(1), starts, ends, OF_WORDS)))
            at = end
        return tuple(map(np.concatenate, zip(*found)))

    def parts(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the sentences or parts end, which cover the whole text; and part and hash of every word."""
        starts, ends, hashes = self.words(text)
        cuts = np.array([found.end() for found in ENDS.finditer(text)], np.int64)
        sentence = np.searchsorted(cuts, starts, "right")
        if len(starts) > LONG:
            # the word with the smallest hash in each window, the first of equal ones
            width, least = 1, hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
            while 2 * width <= WINDOW:
                width, least = 2 * width, np.minimum(least[:-width], least[width:])
            least = np.minimum(least[: len(least) - WINDOW + width], least[WINDOW - width :])
            inside = sentence[: len(least)] == sentence[WINDOW - 1 :]
            words = np.unique(least[inside & (np.bincount(sentence)[sentence[: len(least)]] > LONG)].astype(np.uint32)).astype(np.int64)
            cuts = np.union1d(cuts, ends[words[np.append(sentence, -1)[words + 1] == sentence[words]]])
        if not len(cuts) or cuts[-1] < len(text):
            cuts = np.append(cuts, len(text))
        return cuts, np.searchsorted(cuts, starts, "right"), hashes

    def runs(self, text: bytes, length: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """For every run: its first and last part in one number, and two hashes of its words; and the number of parts.

        A run has ``length`` parts with words, or more where these hold fewer than
        ``min_words`` words.
        """
        cuts, part, hashes = self.parts(text)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        filled, sizes = part[first], np.append(first, len(part))
        ends = np.maximum(np.searchsorted(sizes, first + min_words), np.arange(len(first)) + length)
        ends = ends[ends <= len(first)]
        places = filled[: len(ends)] << 32 | filled[ends - 1]
        keys = [self._stretches(hashes, first[: len(ends)], sizes[ends], base).view(np.int64) for base in OF_RUNS]
        return places, *keys, len(cuts)


def drop_repeated_passages(documents: DataFrame, run_sentences: int = 2, min_words: int = 16) -> DataFrame:
    """Per row of (doc_id, text): doc_id, text without repeated passages, n_sentences, n_removed.

    A passage counts as repeated if ``run_sentences`` or more of its sentences
    in a row, with at least ``min_words`` words, stand anywhere else, in the
    same document or another, whatever the case of their letters and the white
    space between words. The first place in the document with the smallest
    ``doc_id`` stays. Rows that share an id are one document. Rows without an
    id lose what a document with an id holds, and keep the rest. A null or
    empty text becomes an empty one, with one sentence.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def found(batches):
        passages = Passages()
        for batch in batches:
            out, held = [], 0
            for at, text in enumerate(batch["text"]):
                raw = (text.as_py() or "").encode()
                places, keys, checks, parts = passages.runs(raw, run_sentences, min_words)
                again = np.ones(len(keys), bool)
                again[np.unique(keys, return_index=True)[1]] = False
                row = np.full(len(keys) + 1, xxhash.xxh64_intdigest(raw, 42), np.uint64).view(np.int64)
                # the last row tells the number of parts, as a negative place
                out.append((np.full(len(row), at), row, np.append(places, -parts), np.append(keys, 0), np.append(checks >> 32, 0), np.append(again, False)))
                held += len(row)
                if held > AT_ONCE or at == len(batch) - 1:
                    which, *columns = map(np.concatenate, zip(*out))
                    yield dict(zip(("_text", "_place", "_key", "_check", "_again"), map(pa.array, columns))) | {"doc_id": batch["doc_id"].take(pa.array(which))}
                    out, held = [], 0

    spans = stored(
        map_batches(documents.select("doc_id", "text"), found, f"doc_id {kind}, _text bigint, _place bigint, _key bigint, _check int, _again boolean"),
        "sentence-runs",
    )
    firsts = spans.where("not _again and _place >= 0").drop("_again")
    repeated = stored(firsts.groupBy("_key", "_check").agg(F.min("doc_id").alias("_keeper"), F.count("*").alias("_n")).where("_n > 1"), "repeated-runs")
    elsewhere = join_counted(firsts, repeated, ["_key", "_check"], "_n", "_text").where("_keeper != doc_id or doc_id is null and _keeper is not null")
    covered = (
        elsewhere.select("doc_id", "_text", "_place").union(spans.where("_again or _place < 0").select("doc_id", "_text", "_place"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of"))
        .agg(F.collect_set(F.when(F.col("_place") >= 0, F.col("_place"))).alias("_spans"), (-F.min("_place")).alias("_parts"))
    )
    joined = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash")).join(
        covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_of")), "left"
    )

    def rest(batches):
        passages = Passages()
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch["text"], batch["_spans"]):
                text = text.as_py() or ""
                gone = 0
                if spans.is_valid and len(spans):  # only these texts are cut again
                    raw = text.encode()
                    ends = passages.parts(raw)[0]
                    places, change = spans.values.to_numpy(), np.zeros(len(ends) + 1, np.int64)
                    np.add.at(change, places >> 32, 1)
                    np.add.at(change, (places & 0xFFFFFFFF) + 1, -1)
                    lost = np.cumsum(change)[:-1] > 0
                    gone = int(lost.sum())
                    text = b"".join(raw[a:b] for a, b, out in zip([0, *ends.tolist()], ends.tolist(), lost.tolist()) if not out).decode()
                texts.append(text)
                removed.append(gone)
            yield {"doc_id": batch["doc_id"], "text": texts, "n_sentences": batch["_parts"], "n_removed": removed}

    return map_batches(joined.select("doc_id", "text", "_spans", "_parts"), rest, f"doc_id {kind}, text string, n_sentences bigint, n_removed bigint")
