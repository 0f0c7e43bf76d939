"""Corpus operators against brute force, on small invented rows that include odd ones."""

from __future__ import annotations

import itertools
import os
import random
import re
import string
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinelex.llm import (
    code_search, components, context_mixing, hamming_index, language_id, license_scan, line_dedup, mixing, packing,
    quality, queries, running_totals, scoring, simhash, span_dedup,
)
from cinelex.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, copies string"
LONG_LINE = "the same long line, word for word"


def made_up_text(seed: int, words: int = 60) -> str:
    """Invented words in sentences and lines."""
    draw = random.Random(seed)
    parts = ["ba", "de", "ki", "lo", "mu", "na", "po", "ri", "sa", "tu"]
    text = ""
    for i in range(words):
        text += "".join(draw.choices(parts, k=draw.randint(1, 3))) + draw.choice([" ", " ", " ", ". ", ".\n"])
    return text


@pytest.fixture(scope="module")
def documents(spark):
    """Plain documents, and odd ones: nulls, blanks, repeated rows, ties, a very long text, columns with clashing names."""
    texts = [made_up_text(i) + f"\n{LONG_LINE}\n" * (i % 3 == 0) for i in range(30)]
    rows = [(i, t, "aa", f"s{i % 4}", i, "x") for i, t in enumerate(texts)]
    rows += [(40, texts[3], "aa", None, None, None), (41, texts[3].upper(), "aa", "s1", 1, "y")]
    rows += [(50, None, None, "s0", 1, "z"), (51, "", "aa", "s0", 1, "z"), (52, " \t\n ", None, None, 1, None), (53, "word", "aa", "s2", 2, "z")]
    rows += [(60, made_up_text(60, 20_000), "aa", "s3", 3, "z")]
    rows += [(None, f"{LONG_LINE}\nno id", "aa", "s1", 4, "z")] + [(70, f"{LONG_LINE}\ntwice", "aa", "s1", 5, "z")] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


OPERATORS = {
    "lines": lambda d: line_dedup.drop_shared_lines(d),
    "passages": lambda d: span_dedup.drop_repeated_passages(d),
    "mix": lambda d: mixing.mix_sources(d),
    "near": lambda d: simhash.near_duplicates(d),
    "licences": lambda d: license_scan.scan_licenses(d),
    "quality": lambda d: quality.judge(d, None),
    "pack": lambda d: packing.pack(d, 256),
    "language": lambda d: language_id.predict(d, language_id.train(d)),
    "scores": lambda d: scoring.score(d, F.lit(True)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_tables_give_empty_tables(empty, name):
    assert OPERATORS[name](empty).collect() == []


def test_shared_lines(documents):
    rows = documents.collect()
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            key = line.strip(" \t\n\x0b\x0c\r").lower()
            if len(key) >= 10 and r.doc_id is not None:
                holders[key].add(r.doc_id)
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").lower() for line in lines]
        kept = [line for line, k in zip(lines, keys) if not (len(holders[k]) > 1 and r.doc_id != min(holders[k]))]
        want[r.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept), r.copies] += 1
    got = line_dedup.drop_shared_lines(documents)
    assert got.columns == [*documents.columns, "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.copies) for r in got.collect()) == want


def test_running_totals_of_a_long_group(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, "b").otherwise(F.lit(None)).alias("g"), (F.col("id") % 7).alias("v"), "id",
        running_totals.shuffled_position(F.col("id")).alias("position"),
    )
    sums: dict = defaultdict(int)
    want = {}
    for r in sorted(rows.collect(), key=lambda r: (r.position, r.id)):
        want[r.id] = sums[r.g]
        sums[r.g] += r.v
    assert {r.id: r.before for r in running_totals.running_totals(rows, ["g"], "v", ["id"]).collect()} == want


def test_mix_comes_near_its_targets(documents):
    plan = [r for r in mixing.plan_mix(documents).collect()]
    taken, target, largest = Counter(), {}, Counter()
    for r in plan:
        assert 0 <= r.copies <= 3 and r.target <= 3 * r.source_size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect())[0] == next(r.copies for r in plan if r.doc_id == 0)


def test_gray_index_finds_all_links():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 20, np.uint64)
    codes = np.unique(np.concatenate([centres, *[c ^ (np.uint64(1) << draw.integers(0, 64, 40, np.uint64)) for c in centres]]))
    index = hamming_index.GrayIndex(codes)
    found = {(int(index.codes[i]), int(index.codes[j])) for a, b in index.links(2) for i, j in zip(a, b)}
    want = {frozenset((int(a), int(b))) for a, b in itertools.combinations(codes, 2) if int(a ^ b).bit_count() <= 2}
    assert {frozenset(p) for p in found} == want and len(found) == len(want)


def test_fingerprints_are_majorities_of_shingle_hashes():
    for text in (None, " \n", "One", "one TWO", made_up_text(3), "a b c d " * 40, "É b\u00a0c d\x0be f"):
        words = [w.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for w in re.findall("[^\x20\x09-\x0D]+", text or "")]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    roots = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 500 for i in range(501, 560)}


@pytest.mark.parametrize("sizes", [(1 << 12, 1 << 16), (4, 1 << 16), (4, 3)])  # one group, many, and crowded ones dealt again
def test_near_duplicates(documents, monkeypatch, sizes):
    monkeypatch.setattr(simhash, "INDEX_CODES", sizes[0])
    monkeypatch.setattr(simhash, "MOST_CODES", sizes[1])
    rows = [(r.doc_id, simhash.fingerprint(r.text)) for r in documents.collect()]
    reach = {i: {i} for i in range(len(rows))}
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (rows[i][1] ^ rows[j][1]).bit_count() <= 2 and reach[i] is not reach[j]:
            both = reach[i] | reach[j]
            for k in both:
                reach[k] = both
    want = Counter((d, min((rows[k][0] for k in reach[i] if rows[k][0] is not None), default=None)) for i, (d, _) in enumerate(rows))
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()) == want
    kept = {r.doc_id for r in simhash.keep_first(documents).collect()}
    assert 3 in kept and not kept & {40, 41, 51, 52}


def test_repeated_passages(spark):
    passage = made_up_text(900, 60).replace("\n", " ").strip(" .") + "."
    rows = [(1, f"Start one. {passage} End one."), (2, f"Begin two. {passage} Close two."), (3, made_up_text(901)), (None, passage), (4, None)]
    got = {r.doc_id: r for r in span_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text.split() == "Begin two. Close two.".split()
    assert got[None].text.strip() == "" and (got[4].text, got[4].n_removed) == ("", 0)


def test_any_passage_of_51_words_shares_a_run():
    draw, cutter = random.Random(11), span_dedup.Passages()
    invent = lambda n, ends: " ".join(f"w{draw.randrange(5000)}" + "." * (draw.random() < ends) for _ in range(n))
    for i in range(3000):
        ends = (0, 0.03, 0.1)[i % 3]
        passage = invent(51, ends)
        first, second = (f"{invent(30, ends)} {passage} {invent(30, ends)}".encode() for _ in range(2))
        assert set(cutter.runs(first, 2, 16)[1]) & set(cutter.runs(second, 2, 16)[1]), passage


def removed_parts(rows, run_parts, min_words):
    """Which parts of each text a repeated run covers, by comparing the words of all runs."""
    cutter, places, gone = span_dedup.Passages(), defaultdict(list), {}
    for doc_id, text in sorted(rows):
        ends = cutter.parts(text.encode())[0].tolist()
        words = [text.encode()[a:b].lower().split() for a, b in zip([0, *ends], ends)]
        filled = [i for i, each in enumerate(words) if each]
        gone[doc_id] = [False] * len(words)
        for i in range(len(filled)):
            for j in range(i + run_parts, len(filled) + 1):
                run = [word for at in filled[i:j] for word in words[at]]
                if len(run) >= min_words:
                    places[tuple(run)].append((doc_id, filled[i], filled[j - 1]))
                    break
    for first, *others in places.values():
        for doc_id, start, end in others:
            gone[doc_id][start : end + 1] = [True] * (end + 1 - start)
    return gone


def test_removed_passages_equal_brute_force(spark):
    shared = [made_up_text(300 + i, 40) for i in range(4)]
    draw = random.Random(12)
    rows = [(i, " ".join(draw.choice([*shared, made_up_text(400 + i * 9 + j, 25), "Short one. ", "\n\n"]) for j in range(6))) for i in range(40)]
    expected = removed_parts(rows, 2, 16)
    found = span_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_sentences, r.n_removed) for r in found} == {i: (len(gone), sum(gone)) for i, gone in expected.items()}
    assert sum(map(sum, expected.values())) > 100


def test_licence_notices_in_long_texts_take_linear_time():
    padded = b" " + b"mit license gnu lesser general public license " * 25_000
    began = time.process_time()
    assert len(license_scan.notices(padded, license_scan.rules())) >= 25_000
    assert sum(1 for _ in license_scan.phrase_places(padded)) == 50_000
    assert time.process_time() - began < 15  # counted from the start for each place, it took minutes


def test_licence_notices(spark):
    rows = [
        (1, "Released under the MIT License. See the Apache-License!"), (2, "GNU Lesser General Public License v3.0"),
        (3, "SPDX-License-Identifier: BSD-3-Clause"), (4, "a summit license"), (5, None), (6, "Licensed under CC BY-NC 4.0."),
        (7, "See https://joinup.ec.europa.eu/page/eupl for details."),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 3, 7, "apache,mit")
    assert (got[2].base_labels, got[2].labels) == ("gpl", "gpl,lgpl")
    assert [got[i].labels for i in (3, 4, 5, 6)] == ["bsd", "", "", "cc-by-nc"]
    assert got[7].labels == "eupl"
    assert got[4].score == 0 and got[5].n_words == 0 and got[5].first_word is None


def test_repeated_words_match_a_plain_count():
    words = "a b c d e f a b c d e x y a b c d e f".split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    want = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    assert quality.repeated_words(words) == len(want) and quality.repeated_words(words[:4]) == 0


def test_line_labels_tell_boilerplate(spark):
    good = [(i, made_up_text(i, 80), 1) for i in range(40)]
    bad = [(100 + i, "\n".join(f"item{i}{k} | more{k} ### $$$" for k in range(12)), 0) for i in range(40)]
    labelled = spark.createDataFrame(good[:30] + bad[:30], "doc_id long, text string, quality int")
    held_out = spark.createDataFrame(good[30:] + bad[30:] + [(999, None, 0)], "doc_id long, text string, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(held_out, quality.train(labelled)).collect()}
    assert kept == {i: i < 100 for i in kept}


def test_labels_are_drawn_before_they_meet_documents(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "concat('text ', id) text", "1 quality")
    labels = spark.range(1000).selectExpr("id doc_id", "cast(id % 2 as int) quality", "'x' text")
    labels = labels.union(labels).union(spark.sql("select null, 1, 'x'"))  # repeated and null ids
    assert quality.with_labels(docs, labels).count() == 1000
    some = quality.with_labels(docs, labels, per_label=50)
    assert 60 < some.count() < 140 and some.columns == ["doc_id", "text", "quality"]
    assert some.where("quality != doc_id % 2 or text != concat('text ', doc_id)").count() == 0


def test_best_labels_match_all_sequences():
    field, draw = quality.LineField(), np.random.default_rng(3)
    field.emit, field.step = draw.normal(size=(quality.FEATURES, 2)), draw.normal(size=(2, 2))
    features = draw.normal(size=(7, quality.FEATURES))
    value = lambda y: sum((features @ field.emit)[range(7), y]) + sum(field.step[a, b] for a, b in zip(y, y[1:]))
    assert tuple(field.decode(features)) == max(itertools.product((0, 1), repeat=7), key=value)


def test_packing_loses_no_token(documents):
    pieces = packing.pack(documents, 256).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    lengths = Counter()
    for p in pieces:
        lengths[p.doc_id] += p.length
    assert all(lengths[p.doc_id] == p.doc_tokens * (2 if p.doc_id == 70 else 1) for p in pieces)
    assert lengths[50] == lengths[51] == 1


def test_cutting_stock_meets_demand_with_little_waste():
    demand = {s: 50 + 7 * s for s in range(3, 60)}
    plan = packing.cutting_stock(demand, 64)
    made = Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        made.update({s: n * times for s, n in pattern.items()})
    assert made == demand
    least = max(sum(s * n for s, n in demand.items()) / 64, sum(n for s, n in demand.items() if s > 32))
    assert sum(times for _, times in plan) <= 1.03 * least + 30


def test_language_network(spark):
    first, second = "kat mus hond vis boom", "gato raton perro pez arbol"
    rows = [(i, " ".join(random.Random(i).choices((first if i % 2 else second).split(), k=12)), "xy"[i % 2]) for i in range(60)]
    network = language_id.train(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    odd = [(90, None, None), (91, "12 34 !", None), (92, "", "x")]
    got = {r.doc_id: r for r in language_id.predict(spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, lang string"), network).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[40:]) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3


def test_language_stage_drops_gibberish_and_keeps_text(spark):
    # all texts are made up for the test; the gibberish has no label, or a wrong one
    vocabularies = {"x": "kat mus hond vis boom huis water groen", "y": "gato raton perro pez arbol casa verde agua"}
    text = lambda i, words: " ".join(random.Random(i).choices(words.split(), k=30))
    rows = [(i, text(i, vocabularies["xy"[i % 2]]), "xy"[i % 2]) for i in range(200)]
    noise = lambda i: " ".join("".join(random.Random(f"{i} {k}").choices("abcdefghijklmnopqrstuvwxyz", k=6)) for k in range(30))
    odd = [(1000 + i, noise(i), None) for i in range(20)] + [(2000, "съешь ещё этих мягких булок", None), (2001, "12 !", None), (2002, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == list(range(200))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()}
    assert kept == {r[0] for r in rows + odd} - {2001, 2002}


def test_network_gradient():
    network = language_id.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    grid, mask = language_id.as_bytes([b"hello", b"hey", b"oh"])
    truth = np.array([0, 1, 1])
    loss = lambda: -(network.positions(grid, mask)[:, np.arange(3), truth] * mask.T).sum() / mask.sum()
    slopes = network.gradient(grid, mask, truth)
    for name, at in (("f_in", (ord("h"), 1)), ("b_in", (ord("e"), 4)), ("f_state", (1, 7)), ("b_state", (2, 2)), ("out", (4, 1))):
        value, ends = network.weights[name][at], []
        for step in (1e-2, -1e-2):
            network.weights[name][at] = value + step
            ends.append(loss())
        network.weights[name][at] = value
        assert slopes[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-2, abs=2e-5)


def test_model_scores(documents):
    got = {r.doc_id: r for r in scoring.score(documents, F.coalesce(F.col("doc_id") < 20, F.lit(False))).collect()}
    counts = Counter(w for r in documents.collect() if r.doc_id is not None and r.doc_id < 20 for w in [*(r.text or "").lower().split(), ""])
    total = sum(counts.values())
    for r in documents.where("doc_id in (5, 25, 50, 53)").collect():
        words = [*(r.text or "").lower().split(), ""]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].train_tokens) == (len(words), total)
        assert got[r.doc_id].n_known == sum(w in counts for w in words) and got[r.doc_id].base_score == pytest.approx(base)
        assert np.isfinite(got[r.doc_id].score) and got[r.doc_id].score < 0


def test_byte_code_is_a_prefix_code():
    codes, lengths = context_mixing.byte_code(np.arange(256.0) ** 2)
    words = {format(c, f"0{n}b") for c, n in zip(codes.tolist(), lengths.tolist())}
    assert len(words) == 256 and sum(2.0 ** -len(w) for w in words) == 1
    assert not any(a != b and b.startswith(a) for a in words for b in words)


def test_nearest_codes_are_exact(spark):
    draw = np.random.default_rng(5)
    codes = draw.integers(-(2**63), 2**63 - 1, 300).tolist()
    codes += [codes[0]] * 40 + [c ^ (1 << int(b)) for c, b in zip(codes[:60], draw.integers(0, 63, 60))]
    rows = list(enumerate(codes))
    table = spark.createDataFrame(rows + [(1000, None), (None, 5)], "vec_id long, code long")
    got = defaultdict(list)
    for r in code_search.nearest_codes(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.vec_id))
    want = {i: sorted(((c ^ q) & (2**64 - 1)).bit_count() * 10**6 + j for j, c in rows if j != i)[:5] for i, q in rows if i % 20 == 0}
    assert {q: [d * 10**6 + v for d, v in near] for q, near in got.items()} == want


def test_nearest_vectors_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(code_search, "BLOCK_NUMBERS", 4000)  # several blocks
    vectors = np.random.default_rng(6).normal(size=(300, 70))
    vectors[200:230] = vectors[50]  # exact copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [rows[7], (1000, None), (1001, []), (None, rows[0][1])], "vec_id long, embedding array<double>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    apart = np.round(1 - unit @ unit.T, 9)
    assert got == {q: sorted((i for i in range(300) if i != q), key=lambda i: (apart[q, i], i))[:10] for q in range(0, 300, 50)}


def test_packed_ids_are_the_tokenizer_s_own(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "a<|endoftext|> b <|endoftext|>", " \t\n  two  spaces\r\n", "\x85\xa0\u3000x", "it's 12 o'clock", "漢字🙂é", "", "w" * 300, made_up_text(77)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.doc_tokens, r.ids_crc32) for r in packing.pack(rows, 2048).collect()}
    ids = [np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for text in texts]
    assert found == {i: (len(each), zlib.crc32(each.tobytes())) for i, each in enumerate(ids)}


@pytest.mark.parametrize("words", [4, 19])
def test_short_documents_leave_little_room(spark, words):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" a"), words).alias("text"))
    pieces = packing.pack(rows, 2048).collect()
    assert {r.length for r in pieces} == {words + 1}
    assert 3000 * (words + 1) >= 0.95 * 2048 * (max(r.sequence_id for r in pieces))


def test_mixing_weights_are_learned_from_every_word(spark):
    n = 300_000
    words = spark.range(n).select(F.hex("id").cast("binary").alias("word"), F.lit(1).cast("long").alias("total"))
    words = words.withColumn("topics", F.array(F.struct(F.lit(3).alias("topic"), F.col("total").alias("n"))))
    mixer = scoring.train(stored(words, "many-words"))
    lengths = mixer.code[1]
    bits = sum(int(lengths[list(b"%X " % i)].sum()) for i in range(n))
    assert mixer.seen.sum() - 100 * len(mixer.seen) == pytest.approx(bits)


def test_evidence_is_worked_out_once_for_all_words(monkeypatch):
    words = [b"w%d" % i for i in range(20_000)]
    code = context_mixing.byte_code(np.arange(256.0))
    spelling, times = context_mixing.Spelling(words, np.zeros(len(words), np.int64), code), np.ones(len(words), np.int64)
    owners = context_mixing.claim_slots([spelling])
    counts = np.zeros((context_mixing.PREDICTORS, 1 << context_mixing.SLOT_BITS, 2), np.float32)
    context_mixing.count_bits(spelling, times, owners, counts)
    mixer = context_mixing.Mixer(counts, owners, code)
    asked, evidence = [], context_mixing.evidence
    monkeypatch.setattr(context_mixing, "evidence", lambda found: (asked.append(found.shape), evidence(found))[1])
    assert len(spelling.bit) > 5 * context_mixing.BLOCK
    assert mixer.learn(spelling, times).sum() == len(spelling.bit)
    assert len(asked) == context_mixing.PREDICTORS
    slot, bit = spelling.slots[0][7], spelling.bit[7]  # a word finds the others' counts, not its own
    others = counts[0, slot] - np.eye(2, dtype=np.float32)[bit]
    assert mixer.others[0][0][slot, bit] == pytest.approx(evidence(others)[0])


def test_words_of_many_texts_are_counted_together():
    texts = ["b A a\tB c", None, "", " \n", " x\x1c\x85 X\x0b\x0cx\xa0y ", "É é", "z z y y"]
    found = scoring.count_words(pa.array(texts, pa.string()))
    counts = [Counter() for _ in texts]
    for text, word, n in zip(found.text, found.word, found.n):
        counts[text][found.words[word]] += int(n)
    plain = [(text or "").encode().lower().split() for text in texts]
    assert counts == [Counter([*words, b""]) for words in plain]
    most = [max(((n, word) for word, n in Counter(words).items()), default=None) for words in plain]
    assert found.topics.tolist() == [xxhash.xxh32_intdigest(m[1]) % context_mixing.TOPICS if m else 0 for m in most]


def test_the_least_language_score_counts_every_row(spark, monkeypatch):
    scores = [i / 1000 for i in range(1, 1001)]
    rows = spark.createDataFrame([(i, "text", "en", score) for i, score in enumerate(scores)], "doc_id long, text string, lang string, score double")
    rated = lambda docs, network: docs.join(rows.select("doc_id", "score"), "doc_id").select("doc_id", F.lit("en").alias("lang_pred"), "score")
    monkeypatch.setattr(language_id, "predict", rated)
    assert language_id.least_score(rows.drop("score"), None) == pytest.approx(0.0055, abs=1e-4)
