"""Write the token ids of a corpus as compressed binary files, and read them.

An archive is a folder. ``frequencies.bin`` holds the shared frequency table
(one unsigned 32-bit share for each id). Each ``tokens-NNNNN.bin`` holds the
documents of one range of document ids, in ascending order:

    blocks       rANS states and words of up to BLOCK_IDS ids each
    documents    for each document its id, whether it has one, and its number of ids
    checkpoints  for each block its place, size, number of ids and CRC-32
    footer       the numbers of documents and of blocks, and the format's name

All numbers are little-endian. A checkpoint lets a reader start at any block,
and its checksum tells whether the ids came back unchanged.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicflow.llm.entropy_coding import LANES, FrequencyTable
from topicflow.llm.shared_files import new_file, open_file
from topicflow.llm.text_buffers import ragged, slices
from topicflow.llm.text_pieces import distinct_pieces, safe_next_bytes
from topicflow.session import fresh_path

BLOCK_IDS = 1 << 19
END_ID = 1
_FOOTER = struct.Struct("<qq8s")
_NAME = b"ranstok1"
_DOCUMENT = np.dtype([("id", "<i8"), ("known", "u1"), ("n_ids", "<i8")])
_CHECKPOINT = np.dtype([("place", "<i8"), ("size", "<i8"), ("n_ids", "<i8"), ("crc", "<u4")])
#: Distinct pieces whose ids a task remembers.
_REMEMBERED = 700_000
_SLICE_BYTES = 4 << 20
#: A control character that stands between pieces that are encoded together.
_MARK = "\x01"


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.end = self.kind.type(end_id)
        self.safe = safe_next_bytes(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        #: Then "The" and "the" are one piece, except where a special string could arise.
        self.ignores_case = ids("The END") == ids("the end") and all(
            t.content.startswith("<|") for t in self.tokenizer.get_added_tokens_decoder().values())
        mark = ids(_MARK)
        #: The id of the mark, if the tokenizer keeps it apart from the words beside it.
        self.mark = mark[0] if len(mark) == 1 and ids(f"a {_MARK} a") == ids("a") + mark + ids("a") else None

    def _learn(self, pieces: list[str]) -> None:
        """Encode many pieces as one text with marks in between, which is faster than one by one."""
        at_once = 1 if self.mark is None else 100
        apart = [p for p in pieces if at_once == 1 or _MARK in p]
        joined = [p for p in pieces if _MARK not in p] if at_once > 1 else []
        texts = [f" {_MARK} ".join(joined[k:k + at_once]) for k in range(0, len(joined), at_once)]
        for k, found in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.kind)
            marks = np.flatnonzero(ids == self.mark)
            firsts, lasts = (x * self.kind.itemsize for x in (np.r_[0, marks + 1], np.r_[marks, len(ids)]))
            packed = ids.tobytes()
            own = (packed[a:b] for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True))
            self.known.update(zip(joined[k * at_once:(k + 1) * at_once], own, strict=True))
        for piece, found in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, self.kind).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text and the end id, packed."""
        if self.ignores_case and not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Some letters and marks compose in lower case only, and the tokenizer composes before it lower-cases.
            marked, lower = pc.match_substring_regex(texts, r"[A-Z]\p{M}"), pc.ascii_lower(texts)
            texts = pc.if_else(marked, texts, lower) if pc.any(marked).as_py() else lower
        pieces, at, first = distinct_pieces(texts, self.safe)
        pieces = pieces.to_pylist()
        if new := [p for p in pieces if p not in self.known]:
            if len(self.known) + len(new) > _REMEMBERED:
                self.known.clear()
                new = pieces
            self._learn(new)
        packed = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.kind.itemsize
        flat = np.frombuffer(b"".join(packed), self.kind)
        begins, counts = (np.cumsum(sizes) - sizes)[at], sizes[at]
        ids, ends = flat[ragged(begins, counts)], np.r_[0, np.cumsum(counts)][first].tolist()
        pack = zstandard.ZstdCompressor(1).compress
        return pa.array([pack(np.append(ids[a:b], self.end)) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())


def id_type(vocabulary_size: int) -> np.dtype:
    """The smallest unsigned integers that hold all ids."""
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.uint32)


def unpacked(ids: pa.Scalar, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids.as_buffer()), kind)


@lru_cache(maxsize=1)
def piece_encoder(definition: str, end_id: int) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, since loading a tokenizer takes time."""
    return PieceEncoder(definition, end_id)


def token_ids(definition: str, end_id: int = END_ID) -> Callable[..., Column]:
    """A column function: text to its ids, packed; a null text has only the end id.

    ``definition`` is the content of a tokenizer file. The tokenizer must drop
    white space or keep it with the word that follows.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(definition, end_id)
        try:
            for texts in batches:
                yield pa.concat_arrays([pa.array([], pa.binary()),
                                        *(encoder.encode(part) for part in slices(texts, _SLICE_BYTES))])
        finally:
            # An idle worker keeps its memory, which later stages of the executor need.
            encoder.known.clear()
            pa.default_memory_pool().release_unused()

    return encode


def id_counts(tokens: DataFrame, kind: np.dtype) -> np.ndarray:
    """How often each id occurs, summed up within each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(unpacked(ids, kind), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    found = (tokens.select("ids").mapInArrow(count, "id bigint, n bigint")
             .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


class ArchiveFile:
    """Collects the ids of ascending documents and writes them block by block."""

    def __init__(self, out: pa.NativeFile, table: FrequencyTable):
        self.out, self.table = out, table
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.documents: list[tuple[int, int, int]] = []
        self.checkpoints: list[tuple[int, int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(BLOCK_IDS)

    def _write(self, least: int) -> None:
        ids = np.concatenate(self.waiting)
        while len(ids) >= least and len(ids):
            block, ids = ids[:BLOCK_IDS], ids[BLOCK_IDS:]
            states, words = self.table.encode(block)
            place = self.out.tell()
            self.out.write(states.tobytes() + words.tobytes())
            self.checkpoints.append((place, self.out.tell() - place, len(block), zlib.crc32(block)))
        self.waiting, self.n_waiting = [ids], len(ids)

    def close(self) -> None:
        if self.n_waiting:
            self._write(1)
        self.out.write(np.array(self.documents, _DOCUMENT).tobytes())
        self.out.write(np.array(self.checkpoints, _CHECKPOINT).tobytes())
        self.out.write(_FOOTER.pack(len(self.documents), len(self.checkpoints), _NAME))


def write_archive(tokens: DataFrame, folder: str, kind: np.dtype) -> DataFrame:
    """Write ``tokens`` (doc_id, packed ids) in ascending order of doc_id; documents without an id come first.

    Returns one row for each file: its name, its place in that order, and
    how many documents and ids it holds.
    """
    counts = id_counts(tokens, kind)
    shares = FrequencyTable.from_counts(counts).shares.astype("<u4")
    with new_file(f"{folder}/frequencies.bin") as out:
        out.write(shares.tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:05d}.bin"
        with new_file(f"{folder}/{name}") as out:
            archive = ArchiveFile(out, FrequencyTable(shares))
            for batch in chain([first], batches):
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                    archive.add(doc_id, unpacked(ids, kind).astype(np.uint32))
            archive.close()
        documents = archive.documents
        yield pa.record_batch({"name": [name], "part": [part], "n_documents": [len(documents)],
                               "n_ids": [sum(d[2] for d in documents)]})

    spark = tokens.sparkSession
    schema = "name string, part bigint, n_documents bigint, n_ids bigint"
    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return spark.createDataFrame(ordered.mapInArrow(write, schema).collect(), schema)


def read_archive(folder: str, files: DataFrame) -> DataFrame:
    """Each document's place in the whole stream of ids, their number and their CRC-32."""
    rows = sorted(files.collect(), key=lambda f: f.part)
    starts = np.cumsum([0, *(f.n_ids for f in rows)]).tolist()
    listed = files.sparkSession.createDataFrame(
        [(f.name, start) for f, start in zip(rows, starts, strict=False)], "name string, start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*batch.to_pydict().values(), strict=True):
                yield documents_of(f"{folder}/{name}", load_table(folder), start)

    return listed.repartition(max(1, len(rows))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def load_table(folder: str) -> FrequencyTable:
    with open_file(f"{folder}/frequencies.bin") as source:
        return FrequencyTable(np.frombuffer(source.read(), "<u4"))


def documents_of(path: str, table: FrequencyTable, start: int) -> pa.RecordBatch:
    """Decode one file block by block and describe its documents."""
    with open_file(path) as source:
        size = source.size()
        n_documents, n_blocks, name = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if name != _NAME:
            raise ValueError(f"{path} is no token archive")
        index = n_documents * _DOCUMENT.itemsize + n_blocks * _CHECKPOINT.itemsize
        raw = source.read_at(index, size - _FOOTER.size - index)
        documents = np.frombuffer(raw, _DOCUMENT, n_documents)
        checkpoints = np.frombuffer(raw, _CHECKPOINT, n_blocks, documents.nbytes)
        ends = np.cumsum(documents["n_ids"])
        crcs, doc, seen = np.zeros(n_documents, np.int64), 0, 0
        for point in checkpoints:
            ids = decode_block(source, point, table)
            at = 0
            while at < len(ids):
                take = int(min(ends[doc] - seen, len(ids) - at))
                crcs[doc] = zlib.crc32(ids[at:at + take], int(crcs[doc]))
                at, seen = at + take, seen + take
                doc += bool(seen == ends[doc])
    return pa.record_batch({
        "doc_id": pa.array(documents["id"], mask=documents["known"] == 0),
        "start": start + ends - documents["n_ids"], "n_tokens": documents["n_ids"].astype(np.int64),
        "ids_crc32": crcs})


def decode_block(source: pa.NativeFile, point: np.void, table: FrequencyTable) -> np.ndarray:
    raw = source.read_at(int(point["size"]), int(point["place"]))
    states = np.frombuffer(raw, np.uint64, LANES)
    ids = table.decode(states, np.frombuffer(raw, np.uint32, offset=states.nbytes), int(point["n_ids"]))
    if zlib.crc32(ids) != point["crc"]:
        raise ValueError(f"a block of {point['n_ids']} ids is damaged")
    return ids


def archive_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise documents, write their archive in the shared folder and read it back."""
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    tokens, folder = fresh_path(spark, "token-ids"), fresh_path(spark, "token-archive")
    (documents.select("doc_id", token_ids(definition)("text").alias("ids"))
     .write.option("compression", "none").parquet(tokens))
    kind = id_type(Tokenizer.from_str(definition).get_vocab_size())
    return read_archive(folder, write_archive(spark.read.parquet(tokens), folder, kind))


def document_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in the archive of all documents, as read back from its files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return archive_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             f"{folder}/word_bpe_49k.json")
