"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding.

Texts are cut into words in which no token begins outside or ends later, so a word always has the
same ids. Documents are kept as numbers of words in bounded blocks, and only each block's list of
distinct words travels: sorted by word, each distinct word of the corpus is encoded once, and its
ids return to the places that hold it. Decoding looks up every id's piece of bytes.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table
from tidewater.llm.token_files import FrameReader, FrameWriter
from tidewater.session import scratch_path

#: Characters of text after which a block is closed; a longer text is a block of its own.
BLOCK_CHARS = 1 << 25
#: Places of words that a task packs together.
PACKED_WORDS = 1 << 19
#: Bytes of ids that a task hands on together.
OUTPUT_BYTES = 1 << 22
_ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_NO_ID = -(1 << 63)
_SPACE_AFTER_SPACE = re.compile(r"\s\x20")
_WORD_START = re.compile(r"(?<=\S)(?=\x20)|(?<=[a-z])(?=[.,!?;:#$%&*])")
_MARK_AFTER_LETTER = re.compile(r"(?<=[a-z])(?=[.,!?;:#$%&*])")


def split_words(text: str) -> list[str]:
    """Words that make up ``text`` when joined; a space belongs to the word after it.

    The tokenizer always starts a token at a space that follows anything but white space, and
    where a mark follows a letter, so cutting there changes no ids.
    """
    if "\0" in text or _SPACE_AFTER_SPACE.search(text):
        return _WORD_START.split(text)
    return _MARK_AFTER_LETTER.sub("\0", text).replace(" ", "\0 ").split("\0")


class _Block:
    """Documents as numbers of distinct words, numbered as they appear."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.codes, self.doc_ids, self.lengths, self.chars = array("I"), [], [], 0

    def add(self, doc_id: int | None, text: str) -> None:
        words = split_words(text)
        self.codes.extend(map(self.numbers.__getitem__, words))
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(words))
        self.chars += len(text)

    def write(self, folder: str, block: int) -> list[str]:
        """Store the documents; return the distinct words, the most frequent first."""
        codes = np.frombuffer(self.codes, np.uint32)
        order = np.argsort(-np.bincount(codes, minlength=len(self.numbers)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        writer = FrameWriter(system.open_output_stream(_block_path(root, block), compression=None))
        writer.add(np.array(self.doc_ids, "<i8").tobytes())
        writer.add(np.array(self.lengths, "<u4").tobytes())
        writer.add(_pack(rank[codes]))
        writer.close()
        words = list(self.numbers)
        return [words[i] for i in order]


def _block_path(folder: str, block: int) -> str:
    return f"{folder}/{block:016x}.words.zst"


def _read_block(folder: str, block: int) -> tuple[list[int], list[int], np.ndarray]:
    system, root = FileSystem.from_uri(folder)
    with system.open_input_file(_block_path(root, block)) as file:
        ids, lengths, codes = FrameReader(file)
    return (np.frombuffer(ids, "<i8").tolist(), np.frombuffer(lengths, "<u4").tolist(),
            _unpack(codes))


def _encode_words(tokenizer_json: str):
    """(word, block, place) sorted by word -> (block, places, lengths, ids).

    Each word is encoded when it first comes up. Results are packed by block, so that they travel
    as a few long rows instead of one per word.
    """
    def packed(blocks: np.ndarray, places: np.ndarray, which: np.ndarray, known: list[np.ndarray]
               ) -> pa.RecordBatch:
        order = np.argsort(blocks, kind="stable")
        names, begins = np.unique(blocks[order], return_index=True)
        rows = []
        for name, own in zip(names.tolist(), np.split(order, begins[1:]), strict=True):
            found = [known[i] for i in which[own]]
            rows.append({"block": name, "places": _pack(places[own]),
                         "lengths": _pack(np.array([len(f) for f in found])),
                         "ids": _pack(np.concatenate(found))})
        return pa.RecordBatch.from_pylist(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        last, known, which, held = None, [], array("I"), []
        for batch in batches:
            for word in batch.column(0).to_pylist():
                if word != last or not known:
                    last = word
                    known.append(np.array(tokenizer.encode(word, add_special_tokens=False).ids,
                                          np.uint32))
                which.append(len(known) - 1)
            held.append((batch.column(1).to_numpy(), batch.column(2).to_numpy()))
            if len(which) >= PACKED_WORDS:
                yield packed(*map(np.concatenate, zip(*held, strict=True)), np.array(which), known)
                known, which, held = [], array("I"), []
        if which:
            yield packed(*map(np.concatenate, zip(*held, strict=True)), np.array(which), known)
    return run


def _pack(values: np.ndarray) -> bytes:
    """4-byte integers, compressed with their bytes of equal weight side by side."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.ZstdCompressor().compress(planes)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``documents`` (doc_id, text).

    ``ids`` are those of the tokenizers library for the whole text without added special tokens,
    as little-endian 4-byte integers; null and empty texts have none. The tokenizer must be a
    byte-level one with the usual split into words.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = scratch_path(documents.sparkSession, "word-blocks")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(block: _Block) -> pa.RecordBatch:
            name = uuid.uuid4().int >> 65
            return pa.record_batch([pa.array([name]), pa.array([block.write(folder, name)])],
                                   ["block", "words"])

        block = _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block.add(doc_id, text.as_py() or "")
                if block.chars >= BLOCK_CHARS:
                    yield close(block)
                    block = _Block()
        if block.doc_ids:
            yield close(block)

    def assemble(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All packs of one block -> its documents, a few megabytes at a time."""
        table, block = {}, None
        for pack in (row for batch in packs for row in batch.to_pylist()):
            block = pack["block"]
            ends = (4 * np.cumsum(_unpack(pack["lengths"]), dtype=np.int64)).tolist()
            ids = _unpack(pack["ids"]).tobytes()
            table.update(zip(_unpack(pack["places"]).tolist(),
                             map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        doc_ids, lengths, codes = _read_block(folder, block)
        rows, at, size = [], 0, 0
        for doc_id, length in zip(doc_ids, lengths, strict=True):
            ids = b"".join(map(table.__getitem__, codes[at:at + length].tolist()))
            rows.append({"doc_id": None if doc_id == _NO_ID else doc_id, "ids": ids})
            at, size = at + length, size + len(ids)
            if size >= OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENCODED)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENCODED)

    blocks = save_table(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(number, "block long, words array<string>"), "block-words")
    words = blocks.select("block", F.posexplode("words").alias("place", "word")).select(
        "word", "block", "place")
    return (words.repartition("word").sortWithinPartitions("word")
            .mapInArrow(_encode_words(tokenizer_json),
                        "block long, places binary, lengths binary, ids binary")
            .groupBy("block").applyInArrow(assemble, "doc_id long, ids binary"))


def token_pieces(tokenizer_path: str) -> list[bytes]:
    """The bytes that each id stands for; ids that are not in use have none."""
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = json.load(file)
    # Byte-level vocabularies write printable Latin-1 characters as themselves and all other
    # bytes, in order, as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = settings["model"]["vocab"] | {t["content"]: t["id"]
                                               for t in settings["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        pieces[i] = (bytes(byte_of[c] for c in token) if all(c in byte_of for c in token)
                     else token.encode())
    return pieces


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    pieces = token_pieces(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4")
                                  .tolist())).decode("utf-8", "replace") for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                  ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, text string")
