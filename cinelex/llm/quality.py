"""Keep or drop documents by labelling their lines as content or boilerplate.

Fixed rules drop documents that are very short or repeat themselves. For the
rest, a linear-chain conditional random field labels the lines: Viterbi decoding
finds the likeliest labels of all lines together, and the share of words in
content lines decides.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import labelled_sample, map_batches

SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5
BOILERPLATE, CONTENT = 0, 1
FEATURES = 12


def repeated_words(words: list) -> int:
    """Words that lie in a run of five words found at least twice in the text, its first place included."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, reached = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + WINDOW - max(i, reached)
            reached = i + WINDOW
    return covered


def line_features(lines: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """A row of features for each line that has a word, and the lines' numbers of words."""
    split = [(line, words) for line in lines if (words := line.split())]
    seen = Counter(line for line, _ in split)
    rows = []
    for line, words in split:
        n = len(words)
        letters = line.decode(errors="replace")
        rows.append((
            1.0,
            min(n, 30) / 30,
            n < 4,
            min(1.0, (len(line) - len(line.translate(None, SYMBOLS))) / n),
            letters.isupper(),
            min(1.0, (len(line) - len(line.translate(None, b"0123456789"))) / n),
            line.rstrip()[-1:] in (b".", b"!", b"?", b'"', b":"),
            b"|" in line or b"\t" in line,
            seen[line] > 1,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            min(1.0, line.count(b"!!") / n),
            b"http" in line or b"</" in line or b"{" in line,
        ))
    return np.array(rows, np.float32).reshape(-1, FEATURES), [len(words) for _, words in split]


class LineField:
    """A linear-chain conditional random field over two labels."""

    def __init__(self):
        self.emit, self.step = np.zeros((FEATURES, 2)), np.zeros((2, 2))

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of all lines together (Viterbi)."""
        if not len(features):
            return []
        (stay0, go1), (go0, stay1) = self.step.tolist()
        scores = (features @ self.emit).tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            from0, from1 = a + stay0 < b + go0, a + go1 < b + stay1
            back.append((from0, from1))
            a, b = x + (b + go0 if from0 else a + stay0), y + (b + stay1 if from1 else a + go1)
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def fit(self, features: np.ndarray, lengths: np.ndarray, truth: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineField:
        """Maximise the likelihood of ``truth`` (document, line) by gradient ascent; lines beyond ``lengths`` are padding."""
        inside = np.arange(features.shape[1]) < lengths[:, None]
        right = np.eye(2)[truth] * inside[:, :, None]
        follows = inside[:, 1:, None, None]
        seen = (right[:, :-1, :, None] * right[:, 1:, None, :] * follows).sum((0, 1))
        squares = [np.zeros_like(self.emit), np.zeros_like(self.step)]
        total = inside.sum()
        for _ in range(rounds):
            here, pairs = self._expected(features, inside)
            up = np.einsum("ntf,ntl->fl", features, right - here) / total - decay * self.emit
            across = (seen - pairs) / total - decay * self.step
            for weights, slope, square in zip((self.emit, self.step), (up, across), squares):
                square += slope**2
                weights += rate * slope / (np.sqrt(square) + 1e-8)
        return self

    def _expected(self, features: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each line, and expected counts of label pairs (forward-backward)."""
        scores = np.where(inside[:, :, None], features @ self.emit, 0.0)
        n, length, _ = scores.shape
        ahead, behind = np.zeros((length, n, 2)), np.zeros((length, n, 2))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            moved = np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.step, 1) + scores[:, t]
            ahead[t] = np.where(inside[:, t, None], moved, ahead[t - 1])
        for t in range(length - 2, -1, -1):
            moved = np.logaddexp.reduce((behind[t + 1] + scores[:, t + 1])[:, None, :] + self.step, 2)
            behind[t] = np.where(inside[:, t + 1, None], moved, 0.0)
        whole = np.logaddexp.reduce(ahead[-1], 1)
        here = np.exp((ahead + behind - whole[None, :, None]).transpose(1, 0, 2)) * inside[:, :, None]
        pairs = np.zeros((2, 2))
        for t in range(1, length):
            joint = ahead[t - 1][:, :, None] + self.step + (behind[t] + scores[:, t])[:, None, :] - whole[:, None, None]
            pairs += (np.exp(joint) * inside[:, t, None, None]).sum(0)
        return here, pairs


def with_labels(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> DataFrame:
    """Rows of (doc_id, text, quality) for about ``per_label`` distinct ids of each quality in ``labels`` (doc_id, quality).

    The ids are drawn by a hash before they meet the documents, so that few
    are broadcast and no text is shuffled.
    """
    ids = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    share = ids.groupBy("quality").agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 16) / F.lit(2.0**48)
    drawn = ids.join(F.broadcast(share), "quality").where(place < F.col("_share")).select("doc_id", "quality")
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def train(labelled: DataFrame, documents_per_label: int = 500, lines_per_document: int = 100) -> LineField | None:
    """Fit the field on rows of (doc_id, text, quality); None unless both qualities (0 and 1) occur.

    All lines of a document take its quality as their label. The sample is
    bounded: about ``documents_per_label`` documents of each quality, by a
    hash, and the first ``lines_per_document`` lines of each.
    """
    known = labelled.where("quality in (0, 1) and text is not null").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    sample = labelled_sample(known, "quality", documents_per_label).withColumn("_order", F.xxhash64("text"))

    def rows(batches):
        for batch in batches:
            found = [line_features(t.as_py().encode().split(b"\n"))[0][:lines_per_document] for t in batch["text"]]
            yield {"quality": batch["quality"], "_order": batch["_order"], "features": [f.tobytes() for f in found]}

    kept = map_batches(sample.select("text", "quality", "_order"), rows, "quality int, _order bigint, features binary").collect()
    kept = sorted((r._order, r.quality, bytes(r.features)) for r in kept if r.features)
    if len({quality for _, quality, _ in kept}) < 2:
        return None
    found = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for _, _, f in kept]
    lengths = np.array([len(f) for f in found])
    padded = np.zeros((len(found), lengths.max(), FEATURES))
    for i, f in enumerate(found):
        padded[i, : len(f)] = f
    truth = np.repeat(np.array([q for _, q, _ in kept])[:, None], padded.shape[1], 1)
    return LineField().fit(padded, lengths, truth)


def judge(documents: DataFrame, field: LineField | None, min_words: int = 10, max_repeated: int = 20, min_content: float = 0.5) -> DataFrame:
    """Per row of (doc_id, text): its counts, whether the fixed rules fail it, its content share and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share. The fixed rules fail texts
    with under ``min_words`` words, or with over ``max_repeated`` percent of
    them in repeated runs of five. A null text has no words and fails. Without
    a field, all lines count as content.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def rows(batches):
        for batch in batches:
            out = {k: [] for k in (*counts, "base_failed", "kept", "content_share")}
            for value in batch["text"]:
                text = value.as_py() or ""
                raw = text.encode()
                words, lines = raw.split(), raw.split(b"\n")
                filled = [line for line in lines if line.split()]
                repeated = repeated_words(words)
                failed = len(words) < min_words or 100 * repeated > max_repeated * len(words)
                share = 0.0 if not words else 1.0
                if words and field is not None:
                    features, sizes = line_features(filled)
                    share = sum(n for n, label in zip(sizes, field.decode(features)) if label == CONTENT) / len(words)
                for k, v in zip(out, (
                    len(words), len(text) - sum(map(text.count, BLANKS)), len(raw) - len(raw.translate(None, SYMBOLS)),
                    len(filled) - len(set(filled)), repeated, failed, not failed and share >= min_content, share,
                )):
                    out[k].append(v)
            yield out | {"doc_id": batch["doc_id"], "base_failed": pa.array(out["base_failed"], pa.bool_()), "kept": pa.array(out["kept"], pa.bool_())}

    schema = ", ".join([f"doc_id {kind}", *[f"{c} bigint" for c in counts], "base_failed boolean", "kept boolean", "content_share double"])
    return map_batches(documents.select("doc_id", "text"), rows, schema)
