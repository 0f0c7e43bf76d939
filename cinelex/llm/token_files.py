"""Store a corpus as token ids in binary files, and read them back whole or in part.

A file holds the ids of successive documents in blocks of a fixed size. A block
is transposed into planes: the first byte of all its ids, then the second, and
so on (or single bits). Neighbouring values in a plane are alike, so each plane
is compressed by itself with zstandard. After the blocks follow the documents'
ids and lengths and the size of every plane, from which any run of ids can be
found without reading the rest. The layout:

    blocks | documents (Arrow stream) | plane sizes (int64) | TRAILER
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from cinelex.llm.common import map_batches, stored

#: Where the documents and the plane sizes begin, the number of ids, ids a block, planes a block, and a mark.
TRAILER = "<QQQIIQ"
MARK = int.from_bytes(b"idplanes", "little")
#: Ids in a block, and ids that are read, or text bytes that are encoded, at once.
BLOCK, AT_ONCE = 1 << 16, 1 << 20
#: Texts whose words are looked up together, unless they are long.
TEXTS = 256
#: Text in one file, on average: some 10 million ids.
FILE_BYTES = 1 << 25
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 1 << 19
SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")


class WordEncoder:
    """The ids that a tokenizer gives to whole texts, found word by word.

    For tokenizers that never join characters across white space and drop it.
    Each distinct word is then encoded once, though texts repeat it.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle threads would take others' time
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: Iterator[bytes]) -> Iterator[bytes]:
        """The ids of each text, little-endian and 4 bytes each."""
        texts = iter(texts)
        while some := [text for text in islice(texts, TEXTS)]:
            if sum(map(len, some)) > AT_ONCE:
                yield from map(self._blocks, some)
                continue
            words = [text.split() for text in some]
            self._learn(set(chain.from_iterable(words)))
            for each in words:
                yield b"".join(map(self.known.__getitem__, each))

    def _blocks(self, text: bytes) -> bytes:
        parts, start = [], 0
        while start < len(text):
            cut = SPACE.search(text, start + AT_ONCE)
            end = cut.start() if cut else len(text)
            words = text[start:end].split()
            self._learn(set(words))
            parts.append(b"".join(map(self.known.__getitem__, words)))
            start = end
        return b"".join(parts)

    def _learn(self, words: set[bytes]) -> None:
        """Look up words of letters many at a time, without the marks that end a clause; the rest one by one."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known, self.pieces = {}, {}
        new, heads, rest = list(words.difference(self.known)), [], []
        for word, text in zip(new, b"\n".join(new).decode().split("\n")):
            head = text.rstrip(".,;:!?")
            if head.isascii() and head.isalpha():
                heads.append((word, head.lower(), text[len(head) :]))
            elif unicodedata.normalize("NFC", head.lower()).isalpha():
                heads.append((word, head, text[len(head) :]))
            else:
                rest.append(word)
        self._letters(list({head for _, head, _ in heads}.difference(self.pieces)))
        marks = list({mark for _, _, mark in heads}.difference(self.pieces))
        self.pieces.update(zip(marks, self._each(marks)))
        for word, head, mark in heads:
            self.known[word] = self.pieces[head] + self.pieces[mark] if mark else self.pieces[head]
        self.known.update(zip(rest, self._each([word.decode() for word in rest])))

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> None:
        """Words of letters are one piece each, whose last id alone marks a word's end."""
        for at in range(0, len(words), 1024):
            some = words[at : at + 1024]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                self.pieces.update((word, raw[a:b]) for word, a, b in zip(some, [0, *ends], ends))
            else:  # a letter that the tokenizer takes apart
                self.pieces.update(zip(some, self._each(some)))


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == 4:
        return [plane.tobytes() for plane in raw.T]
    return [plane.tobytes() for plane in np.packbits(np.unpackbits(raw, 1, bitorder="little"), 0, bitorder="little").T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    raw = np.stack([np.frombuffer(plane, np.uint8) for plane in planes], 1)
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, 0, count, "little"), 1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").ravel()


def write_file(out, documents: Iterator[tuple[object, bytes]], kind: pa.DataType, planes: int = 4, block: int = BLOCK) -> tuple[int, int]:
    """Write (doc_id, ids) one after another to the open file; returns the numbers of documents and ids."""
    compress, names, lengths, sizes, held = zstandard.ZstdCompressor().compress, [], [], [], bytearray()

    def flush(raw: bytes) -> None:
        for plane in map(compress, to_planes(np.frombuffer(raw, "<u4"), planes)):
            out.write(plane)
            sizes.append(len(plane))

    for doc_id, ids in documents:
        names.append(doc_id)
        lengths.append(len(ids) // 4)
        held += ids
        whole = len(held) - len(held) % (4 * block)
        for at in range(0, whole, 4 * block):
            flush(bytes(held[at : at + 4 * block]))
        del held[:whole]
    if held:
        flush(bytes(held))
    at = sum(sizes)
    table = pa.record_batch([pa.array(names, kind), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(table)
    index = sink.getvalue()
    out.write(index)
    out.write(np.array(sizes, "<i8").tobytes())
    out.write(struct.pack(TRAILER, at, at + len(index), sum(lengths), block, planes, MARK))
    return len(names), sum(lengths)


class IdFile:
    """An open file of ids: ``documents`` (doc_id, n_tokens) and any run of its ids."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size() - struct.calcsize(TRAILER)
        documents, sizes, self.n_tokens, self.block, self.planes, mark = struct.unpack(TRAILER, self.file.read_at(struct.calcsize(TRAILER), end))
        if mark != MARK:
            raise ValueError(f"not a file of token ids: {path}")
        self.documents = pa.ipc.open_stream(self.file.read_at(sizes - documents, documents)).read_all()
        self.starts = np.append(0, np.cumsum(np.frombuffer(self.file.read_at(end - sizes, sizes), "<i8")))

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the ``first`` on, or as many as there are; only their blocks are read."""
        count = min(count, self.n_tokens - first)
        expand, parts = zstandard.ZstdDecompressor().decompress, []
        for block in range(first // self.block, -(-(first + count) // self.block)):
            starts = self.starts[block * self.planes : (block + 1) * self.planes + 1]
            raw = self.file.read_at(int(starts[-1] - starts[0]), int(starts[0]))
            planes = [expand(raw[a:b]) for a, b in zip(starts - starts[0], starts[1:] - starts[0])]
            parts.append(from_planes(planes, min(self.block, self.n_tokens - block * self.block)))
        found = np.concatenate(parts) if parts else np.zeros(0, "<u4")
        return found[first % self.block :][:count]


def write_corpus(documents: DataFrame, folder: str, tokenizer: str, end: int, planes: int = 4) -> DataFrame:
    """Encode (doc_id, text) into files under ``folder``, in ascending order of doc_id.

    Returns the list of files: file, n_documents, n_tokens, and ``start``, the ids
    in all files before. ``tokenizer`` is a vocabulary file of the ``tokenizers``
    library that drops white space; ``end`` follows each document. ``planes`` is 4
    (bytes) or 32 (bits). ``folder`` is a path or URI that every executor can write
    to. A task that runs again writes a new file, and only the list says which
    files count. A null text has no ids but the end. Documents without an id come
    first; those that share one are ordered by their text's hash. Other columns are
    ignored. An empty table gives an empty list.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    folder, last = folder.rstrip("/"), np.array([end], "<u4").tobytes()

    def rows(batches):
        encoder = WordEncoder(vocabulary.value)
        batches = (batch for batch in batches if len(batch))
        first = next(batches, None)
        if first is None:
            return

        def encoded():
            for batch in chain([first], batches):
                texts = ((text.as_py() or "").encode() for text in batch["text"])
                for doc_id, ids in zip(batch["doc_id"], encoder.encode(texts)):
                    yield doc_id.as_py(), ids + last

        path = f"{folder}/{uuid.uuid4().hex}.ids"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(name) as out:
            n_documents, n_tokens = write_file(out, encoded(), first["doc_id"].type, planes)
        yield {"part": [TaskContext.get().partitionId()], "file": [path], "n_documents": [n_documents], "n_tokens": [n_tokens]}

    order = ["doc_id", F.xxhash64("text")]
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = documents.select("doc_id", "text").repartitionByRange(size // FILE_BYTES + 1, *order).sortWithinPartitions(*order)
    files = stored(map_batches(ordered, rows, "part int, file string, n_documents bigint, n_tokens bigint"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.select("file", "n_documents", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_corpus(files: DataFrame, doc_id: str = "bigint") -> DataFrame:
    """Every document of the listed files: doc_id, ``start`` (the ids before it) and ``ids`` (little-endian, 4 bytes each)."""

    def rows(batches):
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                file = IdFile(path)
                ends = np.cumsum(file.documents["n_tokens"].to_numpy())
                at = 0
                while at < len(ends):  # some documents at once: at least one, however long
                    first = int(ends[at - 1]) if at else 0
                    to = max(at + 1, int(np.searchsorted(ends, first + AT_ONCE, "right")))
                    ids = file.ids(first, int(ends[to - 1]) - first)
                    starts = np.append(first, ends[at : to - 1])
                    yield {
                        "doc_id": file.documents["doc_id"].slice(at, to - at).combine_chunks(),
                        "start": starts + start,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts - first, ends[at:to] - first)],
                    }
                    at = to

    each = files.select("file", "start").repartition(max(1, files.count()))
    return map_batches(each, rows, f"doc_id {doc_id}, start bigint, ids binary")
