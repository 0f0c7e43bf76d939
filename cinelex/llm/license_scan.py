"""Find licence notices in whole texts with ordered signature rules.

A rule's expression runs only where its keyword occurs. Where detections
overlap, rules of higher priority win: a detection that lies inside an accepted
one is suppressed, so "GNU Lesser General Public License" is not also the GPL.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinelex.llm.common import map_batches
from cinelex.llm.license_rules import rules

#: Turns A-Z to lower case and every other ASCII character but letters and digits to a space.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

#: Phrases that always count, whatever else a text says.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}


class Notice(NamedTuple):
    """A detection: words ``start`` to ``end`` (exclusive) of the text."""

    start: int
    end: int
    label: str
    priority: int
    sure: float


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(NORMAL).split()


def notices(padded: bytes, signatures) -> list[Notice]:
    """The accepted detections in ``padded``: words with a space before and after each."""
    found, present = [], {}
    for rule in signatures:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in padded
        if present[rule.keyword]:
            found += [(rule.priority, m.start(), -m.end(), rule) for m in rule.pattern.finditer(padded)]
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == 32)
    starts, ends, kept = [], [], []  # of accepted detections that lie in no other: both lists ascend
    # by priority, then the longer first; Python's sort keeps the rules' own order among equals
    for priority, start, end, rule in sorted(found, key=lambda f: (f[0], f[1] + f[2])):
        before = bisect_right(starts, start)
        if not before or ends[before - 1] < -end:
            inside = slice(bisect_left(starts, start), bisect_right(ends, -end))
            starts[inside], ends[inside] = [start], [-end]
            first, last = np.searchsorted(spaces, [start, -end]).tolist()
            kept.append(Notice(first - 1, last, rule.label, priority, rule.sure))
    return sorted(kept)


def phrase_places(padded: bytes) -> Iterator[tuple[int, str]]:
    """The word positions where one of the plain phrases starts, with its label."""
    for phrase, label in PHRASES.items():
        word, last = 0, 0
        at = padded.find(b" " + phrase + b" ")
        while at >= 0:
            word, last = word + padded.count(b" ", last, at), at
            yield word, label
            at = padded.find(b" " + phrase + b" ", at + 1)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, notices.

    ``n_base`` counts the places of the plain phrases; ``first_word`` and
    ``last_word`` are the first and last of them, null if there are none.
    ``labels`` has the labels of phrases and notices, sorted and comma-joined.
    ``score`` is how sure it is that the text carries a notice at all: the
    chance that not every detection is mistaken. ``notices`` lists the accepted
    detections. Null and empty texts have no words and empty labels.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    notice = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))

    def rows(batches):
        signatures = rules()
        for batch in batches:
            out = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")}
            for text in batch["text"]:
                words = words_of(text.as_py())
                padded = b" " + b" ".join(words) + b" "
                places = sorted(phrase_places(padded))
                found = notices(padded, signatures)
                base = {label for _, label in places}
                missed = 0.4 if places else 1.0
                for n in found:
                    missed *= 1 - n.sure
                for k, v in zip(out, (
                    len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                    ",".join(sorted(base)), ",".join(sorted(base | {n.label for n in found})), 1 - missed,
                    [{"start": n.start, "end": n.end, "label": n.label} for n in found],
                )):
                    out[k].append(v)
            yield out | {
                "doc_id": batch["doc_id"], "first_word": pa.array(out["first_word"], pa.int64()), "last_word": pa.array(out["last_word"], pa.int64()),
                "notices": pa.array(out["notices"], notice),
            }

    return map_batches(
        documents.select("doc_id", "text"), rows,
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, notices array<struct<start:bigint,end:bigint,label:string>>",
    )
