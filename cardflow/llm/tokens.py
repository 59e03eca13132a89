"""Token sequences on disk in training order.

Texts are tokenised and packed into sequences of fixed length.  A keyed
permutation sends the number of every sequence to its place in training order:
a Feistel network permutes the next larger power of four, and a number that
lands outside the range walks on along its cycle until it is inside.  So the
order needs no sort key, no stored table and no second tokenising pass: numbers
are dealt from an upper bound, and gaps close when slots are counted.

Equal ranges of places become one file each, in which every sequence takes the
same number of bytes: a trainer reads files from front to back and resumes at
any step by arithmetic.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.files import attempt_name, open_folder
from cardflow.llm.landing import landed, scratch_path
from cardflow.llm.wordhash import U64, mix

#: How the ranks' vocabulary splits text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of more than so many characters is encoded apart.
LONGEST_SPACE = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONGEST_SPACE)

#: Bytes of a token id in the files, little-endian.
DTYPE = np.dtype("<u2")

ROUNDS = 4


class Tokenizer:
    """Byte-pair encoding with a vocabulary of ranks; the id after the last closes a text."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` with the closing one, as 16-bit numbers."""
        ids, at = array("H"), 0
        # The pattern can't take very long white space.  It would make all of it but the last
        # character before a word one piece, so that piece is encoded by itself.
        for run in LONG_SPACE.finditer(text) if len(text) > LONGEST_SPACE else ():
            end = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode_ordinary(text[at : run.start()]))
            ids.extend(self.encoding._encode_single_piece(text[run.start() : end]))
            at = end
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        ids.append(self.end)
        return ids.tobytes()


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slots of ``numbers`` under the permutation of ``range(total)`` that ``key`` selects."""
    half = max((max(total - 1, 1).bit_length() + 1) // 2, 1)
    low = U64((1 << half) - 1)
    keys = [mix(np.array([key & (2**64 - 1)], U64) + U64(i + 1)) for i in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> U64(half), x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        return (left << U64(half)) | right

    slots = once(numbers.astype(U64))
    while (outside := slots >= U64(total)).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _place(ranks_of, firsts_of, length: int, total: int, key: int, per_file: int):
    stride = length * DTYPE.itemsize
    schema = pa.schema([("file_no", pa.int32()), ("ticket", pa.int64()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks_of.value)
        number, stop = firsts_of.value.get(TaskContext.get().partitionId(), (0, 0))

        def pack(rows: list[tuple[list, bytes]]) -> pa.RecordBatch:
            nonlocal number
            tickets = permute(np.arange(number, number + len(rows)), total, key)
            number += len(rows)
            if number > stop:
                raise ValueError("the documents changed between two passes; write them to a table first")
            return pa.record_batch(
                [
                    pa.array(tickets // per_file, pa.int32()),
                    pa.array(tickets),
                    pa.array([len(t) // DTYPE.itemsize for _, t in rows], pa.int32()),
                    pa.array([d for d, _ in rows], pa.list_(pa.int64())),
                    pa.array([t for _, t in rows], pa.binary()),
                ],
                schema=schema,
            )

        held, docs, ready = bytearray(), [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                if not text:
                    continue
                held += tokenizer.encode(text)
                docs.append(doc_id)
                whole = len(held) // stride * stride
                for at in range(0, whole, stride):
                    ready.append((docs, bytes(held[at : at + stride])))
                    docs = [doc_id]
                if whole:
                    del held[:whole]
                    docs = [doc_id] if held else []
                if len(ready) >= 500:
                    yield pack(ready)
                    ready = []
        if held:
            ready.append((docs, bytes(held)))
        if ready:
            yield pack(ready)

    return place


def _write(folder: str, length: int, end: int):
    stride = length * DTYPE.itemsize
    padding = np.full(length, end, DTYPE).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, written = None, "", 0
        for batch in batches:
            if out is None and len(batch):
                system, path = open_folder(folder)
                name = attempt_name(f"tokens-{batch.column('file_no')[0].as_py():06d}", ".bin")
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            for tokens in batch.column("tokens"):
                ids = tokens.as_py()
                out.write(ids + padding[len(ids) :])
            yield pa.record_batch(
                {
                    "file_no": batch.column("file_no"),
                    "file": pa.array([name] * len(batch), pa.string()),
                    "nth": pa.array(np.arange(written, written + len(batch))),
                    "n_tokens": batch.column("n_tokens"),
                    "doc_ids": batch.column("doc_ids"),
                }
            )
            written += len(batch)
        if out is not None:
            out.close()

    return write


def write_training_order(
    docs: DataFrame,
    folder: str | None = None,
    *,
    length: int = 2048,
    key: int = 20240301,
    file_text_bytes: int = 32 << 20,
    ranks: bytes | None = None,
) -> DataFrame:
    """Write the tokens of all documents as fixed-length sequences in a keyed random order.

    Returns one row per sequence: ``slot`` (0 is trained on first), ``file``, ``offset`` in
    bytes, ``n_tokens`` (fewer than ``length`` only where a task's documents end; the rest is
    filled with end tokens) and ``doc_ids``, the documents it has tokens of.  Files
    lie in ``folder`` (below the session's checkpoint folder by default), hold
    little-endian 16-bit ids, and take about ``file_text_bytes`` of text each.  The same rows
    lie in ``folder/index``: only the files named there count, others are left from failed tasks.

    Every document ends with an end token; null and empty texts have no tokens and
    appear in no sequence.  Repeated rows are tokenised as often as they occur.
    ``docs`` is read twice and must give the same rows in the same partitions, as
    a stored table does.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    ranks = ranks or read_ranks()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # A token takes a byte or more, so this many sequences suffice.  One short
    # row for every partition of the input.
    bytes_each = texts.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")
    )
    firsts, total, size = {}, 0, 0
    for row in bytes_each.orderBy("part").collect():
        first, total = total, total + -(-row.n // length)
        firsts[row.part] = (first, total)
        size += row.n
    files = max(-(-size // file_text_bytes), 1)
    per_file = max(-(-total // files), 1)
    share = spark.sparkContext.broadcast
    placed = texts.mapInArrow(
        _place(share(ranks), share(firsts), length, max(total, 1), key, per_file),
        "file_no int, ticket long, n_tokens int, doc_ids array<long>, tokens binary",
    )
    ordered = placed.repartitionById(files, F.col("file_no")).sortWithinPartitions("ticket")
    written = landed(
        ordered.mapInArrow(
            _write(folder, length, len(ranks.splitlines())),
            "file_no int, file string, nth long, n_tokens int, doc_ids array<long>",
        ),
        "sequences",
    )
    # One row per file.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("file_no").agg(F.count(F.lit(1)).alias("n")).select(
        "file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    slots = written.join(starts, "file_no").select(
        (F.col("start") + F.col("nth")).alias("slot"),
        "file",
        (F.col("nth") * length * DTYPE.itemsize).alias("offset"),
        "n_tokens",
        "doc_ids",
    )
    slots.write.parquet(f"{folder}/index")
    return spark.read.schema(slots.schema).parquet(f"{folder}/index")


def read_sequences(slots: DataFrame, folder: str, length: int = 2048) -> DataFrame:
    """The token ids that rows of ``slot, file, offset, n_tokens`` point to."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, rows in batch.groupby("file"):
                with system.open_input_file(f"{path}/{name}") as file:
                    ids = [
                        np.frombuffer(file.read_at(int(n) * DTYPE.itemsize, int(at)), DTYPE).astype(int).tolist()
                        for n, at in zip(rows["n_tokens"], rows["offset"])
                    ]
                yield pd.DataFrame({"slot": rows["slot"], "tokens": ids})

    return slots.mapInPandas(read, "slot long, tokens array<int>")
