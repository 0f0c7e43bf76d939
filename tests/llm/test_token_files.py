"""Token files against the tokenizer's own ids and exact round trips, on invented texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelex.llm import token_files
from cinelex.workspace import new_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, start int"
#: Pieces that a tokenizer treats in ways of their own, joined at random below.
ODD = ["Word", "word.", "WORD,", "it's", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "İ", "ΟΔΟΣ", "é", "É", "̸", "=", "क़", "漢字", "🙂", "12", "Ⅷ", "...", "<|endoftext|>", "ﬁ"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_words_have_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "AT_ONCE", 40)
    monkeypatch.setattr(token_files, "REMEMBERED", 60)
    draw = random.Random(5)
    texts = ["".join(draw.choices(ODD, k=draw.randint(0, 14))) for _ in range(3000)]
    with open(VOCABULARY, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    for text, ids in zip(texts, encoder.encode(text.encode() for text in texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("planes", [4, 32])
def test_any_run_of_ids_is_read_back(tmp_path, planes):
    draw = np.random.default_rng(3)
    documents = [(i, draw.integers(0, 1 << draw.integers(1, 33), n, dtype=np.uint64).astype("<u4")) for i, n in enumerate([5, 0, 99, 1, 200, 16])]
    path = str(tmp_path / "some.ids")
    with open(path, "wb") as out:
        token_files.write_file(out, ((i, ids.tobytes()) for i, ids in documents), token_files.pa.int64(), planes, block=16)
    every, file = np.concatenate([ids for _, ids in documents]), token_files.IdFile(path)
    assert file.documents.to_pydict() == {"doc_id": [i for i, _ in documents], "n_tokens": [len(ids) for _, ids in documents]}
    for first in range(0, len(every) + 1, 7):
        for count in (0, 1, 15, 40, len(every) - first):
            assert file.ids(first, count).tolist() == every[first : first + count].tolist()
    with open(path, "ab") as out:
        out.write(b"more")
    with pytest.raises(ValueError, match="not a file"):
        token_files.IdFile(path)


@pytest.mark.parametrize("planes", [4, 32])
def test_corpus_is_read_back_in_order(spark, tokenizer, planes):
    rows = [(i * 3 % 101, f"text {i}, one of many.\nNumber {i}!", "x", i) for i in range(101)]
    rows += [(200, None, None, None), (201, "", "x", 1), (202, "long text " * 50_000, "x", 1), (None, "no id", "x", 1), (203, "twice", "x", 1), (203, "twice", "x", 1)]
    files = token_files.write_corpus(spark.createDataFrame(rows, SCHEMA).repartition(4), new_folder(spark, "ids"), VOCABULARY, 2, planes)
    found = sorted(token_files.read_corpus(files).collect(), key=lambda row: row.start)
    expected = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert [row.doc_id for row in found] == [row[0] for row in expected]
    start = 0
    for row, (_, text, *_) in zip(found, expected):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        start += len(ids)


def test_no_documents_make_no_files(spark):
    files = token_files.write_corpus(spark.createDataFrame([], SCHEMA), new_folder(spark, "ids"), VOCABULARY, 2)
    assert files.count() == 0
    assert token_files.read_corpus(files).count() == 0
