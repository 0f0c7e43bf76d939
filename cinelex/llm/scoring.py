"""Score documents with a bit-level context-mixing model learned from a corpus.

The model's counts come from every training document, through a table of
distinct words. Frequent words, whose number is bounded by their share of the
corpus, are scored where the documents are read; only rare words are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cinelex.llm.common import map_batches, stored
from cinelex.llm.context_mixing import GATES, PREDICTORS, SLOT_BITS, TOPICS, WORDS_MIXED, Mixer, Spelling, byte_code, claim_slots, count_bits

#: Words with more than this share of all words are broadcast: fewer than 2 ** 19 can be.
FREQUENT = 2.0**-19
#: Documents whose words are counted together.
DOCUMENTS_READ = 4096
#: Parts in which the counts of a predictor are added up.
PARTS = 32
#: Distinct words that a task needs at least to learn good mixing weights.
WORDS_LEARNED = 200_000


def bytes_list(words: pa.Array) -> list[bytes]:
    """The array's values; many times faster than ``to_pylist``."""
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


@dataclass
class WordCounts:
    """The distinct lower-cased words of some texts, and how often each text holds which.

    ``text``, ``word`` and ``n`` have an entry for each text and each of its words, as places in the lists of
    texts and ``words``. The end of a text counts as an empty word. ``topics`` has each text's topic.
    """

    words: list[bytes]
    text: np.ndarray
    word: np.ndarray
    n: np.ndarray
    topics: np.ndarray


def count_words(texts: pa.Array) -> WordCounts:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = split.flatten().dictionary_encode()
    words = bytes_list(flat.dictionary)
    if b"" not in words:
        words.append(b"")
    end = words.index(b"")
    owner = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    pairs, n = np.unique(owner * len(words) + flat.indices.to_numpy(), return_counts=True)
    text, word = np.divmod(pairs, len(words))
    text, word, n = (each[word != end] for each in (text, word, n))  # space around a text leaves empty words
    # A text's topic is told by its most frequent word, the last in order where there are several.
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text, n)
    frequent = np.flatnonzero(n == most[text])
    order = np.array(sorted(np.unique(word[frequent]).tolist(), key=words.__getitem__), np.int64)
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.arange(len(order))
    last = np.full(len(texts), -1)
    np.maximum.at(last, text[frequent], rank[word[frequent]])
    topics = np.array([xxhash.xxh32_intdigest(words[order[at]]) % TOPICS if at >= 0 else 0 for at in last], np.int64)
    every = np.arange(len(texts))
    return WordCounts(words, np.append(text, every), np.append(word, np.full(len(texts), end)), np.append(n, np.ones(len(texts), np.int64)), topics)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A signed 64-bit key of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def vocabulary(documents: DataFrame, training: Column) -> DataFrame:
    """Each distinct word with its count in training documents, over all and by topic."""

    def rows(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_READ):
                part = batch.slice(start, DOCUMENTS_READ)
                found = count_words(part["text"])
                times = found.n * part["learn"].to_numpy()[found.text]  # words of the other documents are listed, but count nothing
                pairs, place = np.unique(found.topics[found.text] * len(found.words) + found.word, return_inverse=True)
                topic, word = np.divmod(pairs, len(found.words))
                yield {"word": pa.array(found.words, pa.binary()).take(pa.array(word)), "topic": topic, "n": np.bincount(place, times)}

    pairs = map_batches(documents.select("text", F.coalesce(training.cast("int"), F.lit(0)).alias("learn")), rows, "word binary, topic int, n bigint")
    return (
        pairs.groupBy("word", "topic").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("topic", "n")).alias("topics"))
        .sortWithinPartitions(F.xxhash64("word"))  # learning needs words of all kinds side by side
    )


def spelled(batch: pa.RecordBatch, step: int = WORDS_MIXED):
    """A batch of the vocabulary as (words, topics, counts) with one entry a topic, in parts."""
    lists = batch["topics"]
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    words, flat = bytes_list(batch["word"]), lists.flatten()
    topics, times = flat.field("topic").to_numpy(), flat.field("n").to_numpy()
    for start in range(0, len(owner), step):
        part = slice(start, start + step)
        yield [words[i] for i in owner[part]], topics[part], times[part], owner[part]


def _tasks(words: DataFrame) -> int:
    """Tasks that go over all words with a model's tables each."""
    spark = words.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def bit_counts(words: DataFrame, owners: np.ndarray, code) -> np.ndarray:
    """The counts of all predictors over all words: added up in each task, then part by part."""
    size = (2 << SLOT_BITS) // PARTS
    claimed = words.sparkSession.sparkContext.broadcast(owners)

    def count(batches):
        counts = np.zeros((PREDICTORS, 1 << SLOT_BITS, 2))
        for batch in batches:
            for some, topics, times, _ in spelled(batch):
                count_bits(Spelling(some, topics, code), times, claimed.value, counts)
        for i, part in enumerate(counts.astype(np.float32).reshape(PREDICTORS * PARTS, size)):
            yield {"part": [i], "counts": [part.tobytes()]}

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.float32)
        for part, counts in sums.items():
            yield {"part": [part], "counts": [counts.tobytes()]}

    each = map_batches(words.where("total > 0").select("word", "topics").coalesce(_tasks(words)), count, "part int, counts binary")
    rows = map_batches(each.repartition("part"), add, "part int, counts binary").collect()
    return np.stack([np.frombuffer(r.counts, np.float32) for r in sorted(rows)]).reshape(PREDICTORS, 1 << SLOT_BITS, 2)


def learn_weights(words: DataFrame, mixer: Mixer, tasks: int) -> None:
    """Learn the mixing weights from all ``words``: each task reads its share online, and the results are averaged."""
    shared = words.sparkSession.sparkContext.broadcast(vars(mixer))

    def learn(batches):
        own = Mixer.restore(shared.value)
        own.weights, own.squares, own.seen = own.weights.copy(), own.squares.copy(), own.seen.copy()
        read = np.zeros(GATES)
        for batch in batches:
            for some, topics, times, _ in spelled(batch):
                known = np.flatnonzero(times)
                read += own.learn(Spelling([some[i] for i in known], topics[known], own.code), times[known])
        yield {"read": [read.tobytes()], "weights": [own.weights.tobytes()], "seen": [(own.seen - shared.value["seen"]).tobytes()]}

    found = map_batches(words.select("word", "topics").coalesce(tasks), learn, "read binary, weights binary, seen binary").collect()
    read, weights, seen = (np.stack([np.frombuffer(row[c]) for row in found]) for c in ("read", "weights", "seen"))
    share = (read + 1e-9) / (read + 1e-9).sum(0)
    mixer.weights = (weights.reshape(len(found), GATES, -1) * share[:, :, None]).sum(0)
    mixer.seen = mixer.seen + seen.sum(0).reshape(mixer.seen.shape)


def train(words: DataFrame) -> Mixer:
    """Fit the model on a stored :func:`vocabulary`: counts and mixing weights come from all its training words."""

    def bytes_of(batches):
        for batch in batches:
            times = batch["total"].to_numpy()
            words = bytes_list(batch["word"])
            lengths = np.array([len(w) + 1 for w in words])
            text = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
            yield {"byte": np.arange(256, dtype=np.int32), "n": np.bincount(text, np.repeat(times, lengths), 256)}

    known = words.where("total > 0")
    of_bytes = map_batches(known.select("word", "total"), bytes_of, "byte int, n double").groupBy("byte").agg(F.sum("n").alias("n"))
    frequency = np.zeros(256)
    for byte, n in of_bytes.collect():
        frequency[byte] = n
    code = byte_code(frequency)
    n_words, total = known.agg(F.count("*"), F.sum("total")).first()
    frequent = known.where(F.col("total") > (total or 0) * FREQUENT).select("word", F.explode("topics").alias("t")).where("t.n > 0").select("word", "t.*").toArrow()
    words_, topics, times = frequent["word"].to_pylist(), *[frequent[c].to_numpy() for c in ("topic", "n")]
    keys = np.array([xxhash.xxh3_64_intdigest(w, t) for w, t in zip(words_, topics.tolist())], np.uint64)
    rising = np.lexsort((keys, times))
    parts = [rising[start : start + 8192] for start in range(0, len(rising), 8192)]
    owners = claim_slots(Spelling([words_[i] for i in part], topics[part], code) for part in parts)
    mixer = Mixer(bit_counts(words, owners, code), owners, code)
    tasks = min(n_words // WORDS_LEARNED, _tasks(words))
    if n_words:
        learn_weights(known, mixer, max(tasks, 1))
    return mixer


def score(documents: DataFrame, training: Column) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Texts are read as lower-cased words and an end. ``base_score`` is the log10
    probability by word counts with one added, ``score`` that of the mixing
    model, which also codes the document's topic. Both learn from the rows for
    which ``training`` holds. ``n_known`` counts words seen there. A null or
    empty text is just an end. Rows equal in id and text are added up as one.
    """
    words = stored(vocabulary(documents, training), "vocabulary")
    train_tokens, distinct = words.agg(F.sum("total"), F.count_if(F.expr("total > 0"))).first()
    train_tokens = train_tokens or 0
    spark = documents.sparkSession
    state = spark.sparkContext.broadcast(train(words).state())
    smallest = math.log10(train_tokens + distinct + 1)

    def rate(batches):
        mixer = Mixer.restore(state.value)
        for batch in batches:
            costs = [mixer.log10(some, topics) for some, topics, _, _ in spelled(batch)]
            flat = pa.array(np.concatenate([np.zeros(0), *costs]).astype(np.float32))
            topics = pa.array(batch["topics"].flatten().field("topic"))
            offsets = pa.array(batch["topics"].offsets.to_numpy() - batch["topics"].offsets[0].as_py())
            yield {
                "word": batch["word"], "key": word_keys(bytes_list(batch["word"])), "total": batch["total"],
                "costs": pa.MapArray.from_arrays(offsets, topics, flat),
            }

    rated = stored(map_batches(words, rate, "word binary, key bigint, total bigint, costs map<int,float>"), "rated-words")
    common = rated.where(F.col("total") > train_tokens * FREQUENT).select("word", "total", "costs").toArrow()
    costs = np.zeros((len(common), TOPICS), np.float32)
    for i, pairs in enumerate(common["costs"]):
        for topic, value in pairs.as_py():
            costs[i, topic] = value
    places = {w: i for i, w in enumerate(bytes_list(common["word"].combine_chunks()))}
    frequent = spark.sparkContext.broadcast((places, common["total"].to_numpy(), costs))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def read(batches):
        places, totals, costs = frequent.value
        gains = np.log10(totals + 1) - smallest
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_READ):
                part = batch.slice(start, DOCUMENTS_READ)
                texts = bytes_list(part["text"].fill_null(""))
                found = count_words(part["text"])
                place = np.array([places.get(word, -1) for word in found.words])[found.word]
                lengths = np.array([len(word) + 1 for word in found.words])[found.word]
                common = place >= 0
                at, text, often = place[common], found.text[common], found.n[common]
                total = lambda text, values: np.bincount(text, values, len(texts))
                hashes = np.array([xxhash.xxh64_intdigest(text, 42) for text in texts], np.uint64).view(np.int64)
                yield {
                    "doc_id": part["doc_id"], "_text": hashes, "key": pa.nulls(len(texts), pa.int64()), "topic": found.topics,
                    "n": np.zeros(len(texts), np.int32), "n_tokens": total(found.text, found.n), "n_known": total(text, often),
                    "base_score": total(text, gains[at] * often), "n_bytes": total(found.text, lengths * found.n),
                    "score": total(text, costs[at, found.topics[text]] * often) - math.log10(TOPICS),
                }
                owner, word = found.text[~common], found.word[~common]
                rare, word = np.unique(word, return_inverse=True)
                yield {
                    "doc_id": part["doc_id"].take(pa.array(owner)), "_text": hashes[owner], "key": word_keys([found.words[i] for i in rare])[word],
                    "topic": found.topics[owner], "n": found.n[~common], **{c: np.zeros(len(owner)) for c in sums},
                }

    sums = ["n_tokens", "n_known", "base_score", "score", "n_bytes"]
    parts = stored(
        map_batches(
            documents.select("doc_id", "text"), read,
            f"doc_id {kind}, _text bigint, key bigint, topic int, n int, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint",
        ),
        "word-scores",
    )
    rare = (
        parts.where("key is not null").select("doc_id", "_text", "key", F.shiftleft(F.col("n").cast("long"), 8).bitwiseOR(F.col("topic").cast("long")).alias("_n"))
        .join(rated.where(F.col("total") <= train_tokens * FREQUENT).select("key", "total", "costs"), "key")
        .withColumn("n", F.shiftright("_n", 8)).withColumn("topic", F.col("_n").bitwiseAND(F.lit(255)).cast("int"))
        .select(
            "doc_id", "_text", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("total") > 0, F.col("n")).otherwise(0).alias("n_known"),
            (F.col("n") * (F.log10(F.col("total") + 1) - smallest)).alias("base_score"), (F.col("n") * F.col("costs")[F.col("topic")]).alias("score"), F.lit(0).cast("long").alias("n_bytes"),
        )
    )
    return (
        parts.where("key is null").select("doc_id", "_text", *sums).union(rare)
        .groupBy("doc_id", "_text").agg(*[F.sum(c).alias(c) for c in sums])
        .select(
            "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
            (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )
