"""Token ids in Arrow files of equal-length sequences, for random access.

A corpus is a folder of Arrow IPC files.  ``ids`` and ``mask`` are fixed-size
lists, so that sequence i of a file lies at a computable place and is read
without decoding or copying.  The documents follow one another without gaps;
only the last sequence of a file is padded, which its mask shows.  Beside each
file another one tells where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from sunledger.llm.storage import located
from sunledger.llm.tokens import ID_BYTES, word_encoder

SEQUENCES_PER_BATCH = 512
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes a run of documents to one pair of files."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        files, at = located(path)
        self.length = length
        self.id_type = id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sinks = [files.open_output_stream(at), files.open_output_stream(at + ".documents")]
        self.sequences = pa.ipc.new_file(self.sinks[0], self.schema)
        self.index = pa.ipc.new_file(self.sinks[1], INDEX)
        self.tokens = self.documents = 0
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._places: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._places.append((doc_id, self.tokens, len(ids)))
        self.tokens += len(ids)
        self.documents += 1
        self._waiting.append(ids.astype(self.id_type.to_pandas_dtype()))
        self._n_waiting += len(ids)
        if self._n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self._flush()

    def _flush(self, last: bool = False) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.empty(0, self.id_type.to_pandas_dtype())
        per_batch = self.length * SEQUENCES_PER_BATCH  # all batches but the last are of one size
        whole = len(ids) if last else len(ids) // per_batch * per_batch
        rows, mask = ids[:whole], np.ones(whole, bool)
        if padding := -whole % self.length:
            rows, mask = np.pad(rows, (0, padding)), np.pad(mask, (0, padding))
        table = pa.table([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (rows, mask)],
                         schema=self.schema)
        self.sequences.write_table(table, max_chunksize=SEQUENCES_PER_BATCH)
        self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole
        if self._places:
            self.index.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in zip(*self._places)], schema=INDEX))
            self._places = []

    def close(self) -> None:
        self._flush(last=True)
        for x in (self.sequences, self.index, *self.sinks):
            x.close()


class SequenceReader:
    """Random access to the sequences and documents of one pair of files.

    A local file is mapped into memory, so only what is looked at is read and
    nothing is copied.  Of files elsewhere a whole batch is read at a time.
    """

    def __init__(self, path: str):
        files, at = located(path)
        local = isinstance(files, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(at) if local else files.open_input_file(at))
        self._index = pa.ipc.open_file(files.open_input_file(at + ".documents"))
        self.length = self._file.schema.field("ids").type.list_size
        self._held: tuple[int, pa.RecordBatch | None] = (-1, None)

    def _batch(self, i: int) -> tuple[pa.Array, pa.Array]:
        """All ids of batch i and their mask, as views of the file's bytes."""
        if self._held[0] != i:
            self._held = i, self._file.get_batch(i)
        return tuple(c.values for c in self._held[1].columns)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence i, a view of the file, and its mask, which is false where it is padded."""
        batch, row = divmod(i, SEQUENCES_PER_BATCH)
        ids, mask = (c.slice(row * self.length, self.length) for c in self._batch(batch))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def span(self, start: int, length: int):
        """The ids from start on, as views of one batch after another."""
        while length > 0:
            batch, at = divmod(start, self.length * SEQUENCES_PER_BATCH)
            ids = self._batch(batch)[0].slice(at, length).to_numpy()
            yield ids
            start, length = start + len(ids), length - len(ids)

    def documents(self):
        """Batches of doc_id, start and n_tokens, in the order of the file."""
        for i in range(self._index.num_record_batches):
            yield self._index.get_batch(i)


@dataclass(frozen=True)
class TokenCorpus:
    """The files of a corpus in order, and the number of ids before each."""

    paths: list[str]
    starts: list[int]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 1, length: int = 2048,
                      vocabulary_size: int = 2**16) -> TokenCorpus:
    """Write the ids of all documents in ascending order of doc_id to files in ``folder``.

    ``tokenizer`` is the content of a tokenizer file.  Each document's ids are
    followed by ``end_id``.  Ids take two bytes where the vocabulary allows.
    A task that is repeated writes files of new names; only those of the
    attempt that succeeded belong to the corpus.

    A null text is empty; rows of null doc_id come first; repeated rows are
    all written; an empty table gives a corpus without documents.  Columns
    besides ``doc_id`` and ``text`` are left out.
    """
    id_type = pa.uint16() if vocabulary_size <= 2**16 else pa.uint32()
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches):
        writer = None
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    encoder = word_encoder(tokenizer)
                    path = f"{folder}/{uuid.uuid4().hex}.arrow"
                    writer = SequenceWriter(path, length, id_type)
                writer.add(doc_id, np.frombuffer(encoder.encode(text) + end, "<u4"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [writer.tokens]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", F.xxhash64("text")]
    written = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(write, "part long, path string, n_tokens long").collect())  # one row per file
    written.sort()
    starts = list(accumulate((w.n_tokens for w in written), initial=0))
    return TokenCorpus([w.path for w in written], starts[:-1])


def read_document_digests(spark: SparkSession, corpus: TokenCorpus) -> DataFrame:
    """Read every file back: each document's place in the corpus, its length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    of its ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for _, path, before in zip(*(c.to_pylist() for c in batch.columns)):
                reader = SequenceReader(path)
                for index in reader.documents():
                    doc_id, start, n_tokens = index.columns
                    sums = []
                    for at, n in zip(start.to_pylist(), n_tokens.to_pylist()):
                        crc = 0
                        for ids in reader.span(at, n):
                            crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    yield pa.RecordBatch.from_arrays(
                        [doc_id, pa.array(start.to_numpy() + before), n_tokens, pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = [(i, p, s) for i, (p, s) in enumerate(zip(corpus.paths, corpus.starts))]
    return (spark.createDataFrame(files, "part int, path string, before long")
            .repartitionById(max(1, len(files)), F.col("part"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
