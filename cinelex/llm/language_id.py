"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and labels every position.
A document's probabilities are pooled over all positions of all its words. The
network starts anew at each word, so a word is labelled once for all places
where it occurs in a batch of documents, and no text is cut short.

It also learns words of random letters, as one more label that is never
predicted. Gibberish and text in other languages lose their score to it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import labelled_sample, map_batches

UNKNOWN = "und"
#: Words longer than this many bytes are read in parts of this length.
SPAN = 16
#: Words that are labelled at once, and that a task remembers.
WORDS_AT_ONCE, WORDS_KEPT = 4096, 400_000


def letters_only(text: str | None) -> list[bytes]:
    """The text's lower-cased words of letters, digits left out, cut into spans of at most ``SPAN`` bytes."""
    words = (text or "").lower().encode().translate(LETTERS).split()
    if any(len(w) > SPAN for w in words):
        words = [w[i : i + SPAN] for w in words for i in range(0, len(w), SPAN)]
    return words


LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def as_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values, 0 where a word has ended, and a mask of the places in use."""
    width = max(map(len, words))
    grid = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    return grid, grid > 0


class ByteNetwork:
    """Two gated recurrent layers, one a direction, under a softmax at each position."""

    def __init__(self, labels: list[str], hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {}
        for way in ("f", "b"):
            self.weights[f"{way}_in"] = draw.normal(0, 0.3, (256, 3 * hidden))
            self.weights[f"{way}_state"] = draw.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden))
        self.weights["out"] = draw.normal(0, 0.3, (2 * hidden, len(labels)))
        self.weights["bias"] = np.zeros(len(labels))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, grid: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Hidden states at each position, read forwards or backwards; ``keep`` adds what the gradient needs."""
        h, into, over = self.hidden, self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        state = np.zeros((len(grid), h), np.float32)
        states, steps = np.zeros((grid.shape[1], len(grid), h), np.float32), []
        for t in range(grid.shape[1]) if way == "f" else range(grid.shape[1] - 1, -1, -1):
            x = into[grid[:, t]]
            gates = 1 / (1 + np.exp(-(x[:, : 2 * h] + state @ over[:, : 2 * h])))
            reset, update = gates[:, :h], gates[:, h:]
            fresh = np.tanh(x[:, 2 * h :] + (reset * state) @ over[:, 2 * h :])
            new = np.where(mask[:, t, None], state + update * (fresh - state), state)
            if keep:
                steps.append((t, state, reset, update, fresh))
            state = states[t] = new
        return states, steps

    def positions(self, grid: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-probabilities of the labels at each position: (position, word, label)."""
        both = np.concatenate([self._read("f", grid, mask)[0], self._read("b", grid, mask)[0]], 2)
        return log_softmax(both @ self.weights["out"] + self.weights["bias"])

    def words(self, words: list[bytes]) -> np.ndarray:
        """Per word, the sum of its positions' log-probabilities."""
        order = np.argsort([len(w) for w in words], kind="stable")
        sums = np.empty((len(words), len(self.labels)), np.float32)
        for i in range(0, len(order), WORDS_AT_ONCE):
            part = order[i : i + WORDS_AT_ONCE]
            grid, mask = as_bytes([words[k] for k in part])
            sums[part] = (self.positions(grid, mask) * mask.T[:, :, None]).sum(0)
        return sums

    def gradient(self, grid: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        h, w = self.hidden, self.weights
        read = {way: self._read(way, grid, mask, keep=True) for way in ("f", "b")}
        both = np.concatenate([read["f"][0], read["b"][0]], 2)
        error = np.exp(log_softmax(both @ w["out"] + w["bias"]))
        error[:, np.arange(len(truth)), truth] -= 1
        error *= mask.T[:, :, None] / mask.sum()
        found = {"out": np.einsum("tnh,tnl->hl", both, error), "bias": error.sum((0, 1))}
        from_above = error @ w["out"].T
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            recur = w[f"{way}_state"]
            into, over = np.zeros_like(w[f"{way}_in"]), np.zeros_like(recur)
            later = np.zeros((len(grid), h), np.float32)
            for t, state, reset, update, fresh in reversed(read[way][1]):
                later = later + from_above[t, :, part]
                here = later * mask[:, t, None]
                d_fresh = here * update * (1 - fresh**2)
                d_mixed = d_fresh @ recur[:, 2 * h :].T
                d_reset = d_mixed * state * reset * (1 - reset)
                d_update = here * (fresh - state) * update * (1 - update)
                d_gates = np.concatenate([d_reset, d_update], 1)
                np.add.at(into, grid[:, t], np.concatenate([d_gates, d_fresh], 1))
                over[:, : 2 * h] += state.T @ d_gates
                over[:, 2 * h :] += (reset * state).T @ d_fresh
                later = later - here * update + d_mixed * reset + d_gates @ recur[:, : 2 * h].T
            found[f"{way}_in"], found[f"{way}_state"] = into, over
        return found


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


def fit(words: list[bytes], truth: np.ndarray, labels: list[str], rounds: int = 600, batch: int = 256, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train on labelled words with Adam; the same words give the same network."""
    network, draw = ByteNetwork(labels, seed=seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, rounds + 1):
        chosen = draw.integers(0, len(words), batch)
        grid, mask = as_bytes([words[i] for i in chosen])
        for k, g in network.gradient(grid, mask, truth[chosen]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            pace = rate * (1 - 0.8 * step / rounds)
            network.weights[k] -= (pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def random_words(like: list[bytes], seed: int = 7) -> list[bytes]:
    """As many words of the same lengths, half of them of any letter bytes and half of a to z only."""
    draw = np.random.default_rng(seed)
    letters = np.array([b for b in range(256) if LETTERS[b] != 32 and not 65 <= b <= 90], np.uint8)
    return [draw.choice(letters if i % 2 else letters[letters < 128], len(w)).tobytes() for i, w in enumerate(like)]


def train(labelled: DataFrame, documents_per_label: int = 300, words_per_document: int = 200) -> ByteNetwork | None:
    """Fit the network on rows of (doc_id, text, lang); None if no row has a language and a letter.

    It learns from a bounded sample: about ``documents_per_label`` documents a
    language, by a hash, and at most ``words_per_document`` words of each,
    spread evenly over the document.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = labelled_sample(known, "lang", documents_per_label).select("text", "lang")

    def rows(batches):
        for batch in batches:
            picked = []
            for text in batch["text"]:
                words = letters_only(text.as_py())
                picked.append(b" ".join(words[:: len(words) // words_per_document + 1]))
            yield {"lang": batch["lang"], "words": picked}

    found = sorted((r.lang, bytes(r.words).split()) for r in map_batches(sample, rows, "lang string, words binary").collect())
    pairs = [(word, lang) for lang, words in found for word in words]
    if not pairs:
        return None
    labels = sorted({lang for _, lang in pairs})
    by_label = Counter(lang for _, lang in pairs)
    # each language counts alike: the shorter lists are repeated
    most = max(by_label.values())
    words, truth = [], []
    for k, label in enumerate(labels):
        own = [w for w, lang in pairs if lang == label]
        words += (own * (most // len(own) + 1))[:most]
        truth += [k] * most
    words += random_words(words[:: len(labels)])
    truth += [len(labels)] * most
    return fit(words, np.array(truth), [*labels, UNKNOWN])


def predict(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; ``und`` with score 0 for texts that are null or have no letter.

    The score is the winning language's share of the pooled probability: the
    geometric mean over positions, made to sum to one over the languages and
    the random words.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def rows(batches):
        known: dict[bytes, int] = {}
        table = np.empty((0, 1), np.float32)
        for batch in batches:
            texts = batch["text"]
            names, scores = [], []
            for start in range(0, len(texts), 64):
                counts = [Counter(letters_only(t.as_py())) for t in texts[start : start + 64]]
                if network is None:
                    names += [UNKNOWN] * len(counts)
                    scores += [0.0] * len(counts)
                    continue
                if len(known) > WORDS_KEPT:
                    known = {}
                new = [w for w in dict.fromkeys(w for c in counts for w in c) if w not in known]
                if new:
                    table = np.concatenate([table[: len(known)], network.words(new)]) if known else network.words(new)
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                for text, count in zip(texts[start : start + 64], counts):
                    if not count or not any(map(str.isalpha, text.as_py())):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    at = np.fromiter(map(known.__getitem__, count), np.int64, len(count))
                    times = np.fromiter(count.values(), np.float64, len(count))
                    length = sum(len(w) * n for w, n in count.items())
                    pooled = np.exp(log_softmax(times @ table[at] / length))
                    best = int(pooled[:-1].argmax())
                    names.append(network.labels[best])
                    scores.append(float(pooled[best]))
            yield {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_batches(documents.select("doc_id", "text"), rows, f"doc_id {kind}, lang_pred string, score double")


def least_score(labelled: DataFrame, network: ByteNetwork | None) -> float:
    """The score that tells text in a learned language, from labelled rows that the network has not learned from.

    It is half of what 99 in 100 of these rows reach, so that clean documents
    stay even if they score well below them. Without such rows it is 0. Every
    row counts; scores are rounded to four digits, so that few values are compared.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    scores = predict(known, network).where(F.col("lang_pred") != UNKNOWN)
    return (scores.agg(F.percentile(F.round("score", 4), F.lit(0.01))).first()[0] or 0.0) / 2


def keep_known(documents: DataFrame, network: ByteNetwork | None, least_score: float = 0.0) -> DataFrame:
    """``documents`` without rows whose language is ``und`` or scores under ``least_score``; columns unchanged.

    Rows are kept by id, so rows that share an id stay if one of them is kept.
    Without a network no language can be told, and every row with a letter stays.
    """
    if network is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    kept = predict(documents, network).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    rows = documents.select(F.struct("*").alias("_row"))
    return rows.join(kept.select(F.col("doc_id").alias("_id")), F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")
