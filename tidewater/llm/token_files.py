"""Token ids of documents in compressed binary files with random access.

A file is in the seekable Zstandard format: independent frames, then a seek table in a skippable
frame with each frame's compressed size, size and checksum. There is one frame per document with
its ids as little-endian integers of 2 or 4 bytes, and a last one with the document ids, so a
reader fetches the tail of the file and then only the frames that it wants.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table
from tidewater.session import scratch_path

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
#: Ids below this are stored in two bytes.
_SHORT = 1 << 16
#: A missing document id, in a file's list of them.
_NO_ID = -(1 << 63)
_MARKS_AFTER_LETTER = re.compile(r"(?<=[a-z])(?=[.,!?;:#$%&*])")


class FrameWriter:
    """Appends frames to a binary stream and closes with the seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.entries = stream, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.entries.append(_ENTRY.pack(len(packed), len(data), xxhash.xxh64_intdigest(data)
                                        & 0xFFFFFFFF))
        self.stream.write(packed)

    def close(self) -> None:
        table = b"".join(self.entries) + _FOOTER.pack(len(self.entries), 0x80, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Random access to the frames of a seekable file (an open binary file with ``seek``)."""

    def __init__(self, file):
        self.file = file
        file.seek(0, 2)
        size = file.tell()
        file.seek(size - _FOOTER.size)
        count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        file.seek(size - _FOOTER.size - count * _ENTRY.size)
        table = np.frombuffer(file.read(count * _ENTRY.size), "<u4").reshape(count, 3)
        self.sizes, self.checksums = table[:, 1], table[:, 2]
        self.ends = np.cumsum(table[:, 0], dtype=np.int64)
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> bytes:
        """Frame ``i``, checked against its checksum."""
        start = int(self.ends[i - 1]) if i else 0
        self.file.seek(start)
        data = self.decompressor.decompress(self.file.read(int(self.ends[i]) - start),
                                            max_output_size=int(self.sizes[i]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[i]:
            raise ValueError(f"frame {i} is damaged")
        return data


class WordIds(dict):
    """Ids of a word as bytes, encoded when first asked for; forgets all when it is full."""

    def __init__(self, tokenizer_json: str, code: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.code, self.most = Tokenizer.from_str(tokenizer_json), code, most
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def __missing__(self, word: str) -> bytes:
        ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, code: str) -> WordIds:
    """One table per worker process, kept from task to task."""
    return WordIds(tokenizer_json, code)


def encode_text(text: str, words: WordIds) -> bytes:
    """Ids of a whole text under a tokenizer that lower-cases and drops white space.

    No token of it spans white space or goes on from a letter to a mark, so the text is cut
    there and its pieces are looked up. Capitals are lowered first, except where Python does so
    by context or where a special token's name might come about.
    """
    if "<|" not in text and "Σ" not in text and "İ" not in text:
        text = _MARKS_AFTER_LETTER.sub(" ", text.lower())
    return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int,
                      folder: str | None = None) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write one file per range of ``doc_id``.

    Every document's ids are followed by ``end_id``; a null text has only that. Documents are in
    ascending order within and across files, those without an id first. ``folder`` (by default a
    new one in the shared checkpoint folder) must be open to all executors. Returns the list of
    files, ``(path, width, first_id, n_documents, n_tokens, start)``, where ``start`` counts the ids
    in all files before. A task that is repeated writes a new file, and only files on the list
    count.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= _SHORT else 4
    code = "H" if width == 2 else "I"
    folder = folder or scratch_path(documents.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, ids, tokens = None, [], 0
        words, end = _word_ids(tokenizer_json, code), array(code, [end_id]).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    system, root = FileSystem.from_uri(folder)
                    system.create_dir(root, recursive=True)
                    name = f"{uuid.uuid4().hex}.ids.zst"
                    writer = FrameWriter(system.open_output_stream(
                        f"{root}/{name}", compression=None))
                data = encode_text(text.as_py() or "", words) + end
                writer.add(data)
                ids.append(_NO_ID if doc_id is None else doc_id)
                tokens += len(data) // width
        if writer is not None:
            writer.add(np.array(ids, "<i8").tobytes())
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{name}", "width": width, "first_id": ids[0],
                "n_documents": len(ids), "n_tokens": tokens}])

    files = save_table(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "path string, width long, first_id long, n_documents long, n_tokens long"),
        "token-file-list")
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_document(path: str, width: int, doc_id: int) -> list[np.ndarray]:
    """Token ids of each document named ``doc_id`` in a file, reading only their frames."""
    system, name = FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        frames = FrameReader(file)
        ids = np.frombuffer(frames[len(frames) - 1], "<i8")
        return [np.frombuffer(frames[i], f"<u{width}") for i in np.flatnonzero(ids == doc_id)]


def read_token_files(files: DataFrame, crc: bool = False) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the listed files.

    ``start`` counts the ids of all documents before. With ``crc`` the ids are summed up as
    ``(n_tokens, ids_crc32)``, the checksum being of 4-byte integers.
    """
    import zlib

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, name = FileSystem.from_uri(row["path"])
            with system.open_input_file(name) as file:
                frames, start = FrameReader(file), row["start"]
                rows = []
                for i, doc_id in enumerate(np.frombuffer(frames[len(frames) - 1], "<i8").tolist()):
                    ids = np.frombuffer(frames[i], f"<u{row['width']}").astype("<u4")
                    rows.append({"doc_id": None if doc_id == _NO_ID else doc_id, "start": start}
                                | ({"n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)} if crc
                                   else {"ids": ids}))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = [("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] if crc else [
        ("ids", pa.list_(pa.int64()))]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), *fields])
    columns = "n_tokens long, ids_crc32 long" if crc else "ids array<long>"
    return (files.select("path", "width", "start").repartition(max(1, files.count()), "path")
            .mapInArrow(read, f"doc_id long, start long, {columns}"))
