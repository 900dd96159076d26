"""Token ids of a corpus as Arrow files of equal-length sequences.

The documents, in ascending ``doc_id`` order, form one stream of ids; each
ends with an end id. Every task writes a part of the stream as one Arrow IPC
file whose record batches hold two fixed-size-list columns, ``ids`` and
``mask`` (false in the padding after a file's last id), so any sequence or
token range is a view into the mapped file. Beside it lies a small index of
the documents. A task writes under a name of its own and only files of
finished tasks enter the manifest, so lost executors leave no wrong data.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langmood.llm.expressions import map_batches
from langmood.llm.tokens import PieceEncoder, encode_column, tokenizer_file
from langmood.session import run_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
_MANIFEST = "part long, file string, n_documents long, n_tokens long"


class TokenFileWriter:
    """Writes one part of the stream: ``<file>.ids.arrow`` and ``<file>.docs.arrow``."""

    def __init__(self, file: str, sequence_length: int):
        self._length = sequence_length
        self._type = pa.schema([("ids", pa.list_(pa.uint16(), sequence_length)), ("mask", pa.list_(pa.bool_(), sequence_length))])
        filesystem, path = pa.fs.FileSystem.from_uri(file)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        self._files = [filesystem.open_output_stream(f"{path}.{kind}.arrow") for kind in ("ids", "docs")]
        self._ids, self._docs = (pa.ipc.new_file(f, s) for f, s in zip(self._files, (self._type, _INDEX), strict=True))
        self._waiting, self.n_tokens, self.n_documents = np.zeros(0, np.uint16), 0, 0

    def _write(self, ids: np.ndarray) -> None:
        whole = -(-len(ids) // self._length) * self._length
        mask = np.arange(whole) < len(ids)
        arrays = [pa.array(np.append(ids, np.zeros(whole - len(ids), np.uint16))), pa.array(mask)]
        columns = [pa.FixedSizeListArray.from_arrays(a, self._length) for a in arrays]
        self._ids.write_batch(pa.record_batch(columns, schema=self._type))

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        starts = np.cumsum(lengths) - lengths + self.n_tokens
        self._docs.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(lengths)], schema=_INDEX))
        self.n_tokens, self.n_documents = self.n_tokens + len(ids), self.n_documents + len(lengths)
        self._waiting, size = np.append(self._waiting, ids), self._length * BATCH_SEQUENCES
        full = len(self._waiting) // size * size
        for at in range(0, full, size):
            self._write(self._waiting[at : at + size])
        self._waiting = self._waiting[full:]

    def close(self) -> None:
        if len(self._waiting):
            self._write(self._waiting)
        for f in (self._ids, self._docs, *self._files):
            f.close()


class TokenFile:
    """Random access to the sequences, token ranges and documents of one file."""

    def __init__(self, file: str):
        filesystem, path = pa.fs.FileSystem.from_uri(file)
        local = isinstance(filesystem, pa.fs.LocalFileSystem)
        self._ids, self._docs = (pa.ipc.open_file(pa.memory_map(p) if local else filesystem.open_input_file(p)) for p in (f"{path}.ids.arrow", f"{path}.docs.arrow"))
        self._length = self._ids.schema.field("ids").type.list_size

    def _flat(self, column: int, batch: int) -> np.ndarray:
        return self._ids.get_batch(batch).column(column).flatten().to_numpy(zero_copy_only=column == 0)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, mask) of one sequence."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        part = slice(row * self._length, (row + 1) * self._length)
        return self._flat(0, batch)[part], self._flat(1, batch)[part]

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, as one view for each record batch."""
        size = self._length * BATCH_SEQUENCES
        while count > 0:
            batch, at = divmod(start, size)
            taken = min(count, size - at)
            yield self._flat(0, batch)[at : at + taken]
            start, count = start + taken, count - taken

    def documents(self) -> Iterator[pa.RecordBatch]:
        for number in range(self._docs.num_record_batches):
            yield self._docs.get_batch(number)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``text`` of all documents into files below ``folder``.

    Returns the manifest: one row for each file, ``part`` giving their order.
    Null text is empty (only the end id). Rows that share a ``doc_id``, null
    included (first), each keep their place, ordered by text. Vocabularies of
    up to 65,536 ids are supported. An empty table gives an empty manifest.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches):
        out, part = None, TaskContext.get().partitionId()
        for batch in batches:
            for row, end, ids, offsets in encode_column(PieceEncoder.load(tokenizer.value), batch["text"]):
                if out is None:
                    file = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}"
                    out = TokenFileWriter(file, sequence_length)
                out.add(batch["doc_id"][row:end], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id).astype(np.uint16))
        if out is not None:
            out.close()
            values = [part, file, out.n_documents, out.n_tokens]
            yield pa.record_batch([[v] for v in values], ["part", "file", "n_documents", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def document_digests(manifest: DataFrame) -> DataFrame:
    """Read the files back: each document's place, length and CRC-32 of its ids.

    ``start`` counts the ids of all documents before it; the CRC is over the
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for file, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist(), strict=True):
                opened = TokenFile(file)
                for docs in opened.documents():
                    sums = []
                    for start, count in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist(), strict=True):
                        crc = 0
                        for ids in opened.tokens(start, count):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    starts = pa.array(docs["start"].to_numpy() + base)
                    yield pa.record_batch([docs["doc_id"], starts, docs["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # one row a file: far too few to matter in one task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    tasks = max(manifest.sparkSession.sparkContext.defaultParallelism, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return map_batches(files.repartition(tasks), read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return document_digests(write_token_files(docs, run_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json")))
