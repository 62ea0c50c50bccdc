"""Read and write a tokenized corpus as Huffman-coded files with random access.

All files share one Huffman code, built from corpus-wide token frequencies. Documents are sorted by
ascending id across the files, in file name order. The file layout is

    magic | bit stream | code lengths | checkpoints | documents | trailer

Code lengths take one byte per token id. The checkpoint table stores (bit offset, token offset) per
block, plus a final entry marking the end. The document table stores (doc_id, token count) per document.
Both tables are little-endian int64. The trailer holds the four section sizes and repeats the magic
bytes. Each block can be decoded independently.

The `manifest` Parquet table in the same folder records each file's token offset in the corpus. Spark
commits it last, so a folder without it is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daylake.errors import SettingsError, StoreError
from daylake.files import RunFileSystem
from daylake.llm import arrays
from daylake.llm.huffman import HuffmanCode, compute_code_lengths
from daylake.llm.tasks import (
    Batches,
    Columns,
    Checkpointer,
    map_batches,
    create_output_folder,
    rebatch_by_bytes,
    open_task_input,
    task_output,
)
from daylake.llm.tokens import Vocabulary, tokenize

MAGIC = b"DLHUFF01"
_TRAILER = struct.Struct("<4q8s")
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    max_bits: int = 18,
    block_ids: int = 512,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize all documents and write their token ids to a new folder.

    Code lengths are limited to `max_bits`. A checkpoint is recorded at least every `block_ids` tokens,
    and files roll over once they reach `file_ids` tokens; documents never span files. A null or empty
    text produces only the end-of-document token, and an empty corpus produces an empty manifest.
    """
    if block_ids < 1 or file_ids < 1:
        raise SettingsError("block and file size must be positive")
    spark = docs_df.sparkSession
    folder, checkpointer = create_output_folder(spark, folder), Checkpointer(spark)
    dtype = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    tokenized_df = checkpointer.save(tokenize(docs_df, vocabulary, dtype))
    code_lengths = compute_code_lengths(
        _count_ids(tokenized_df, vocabulary.size, dtype), max_bits
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        code = HuffmanCode(code_lengths)
        slices = rebatch_by_bytes(
            batches, "ids", min(_IDS_PER_BATCH, file_ids) * np.dtype(dtype).itemsize
        )
        for file_index, first_slice in enumerate(slices):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:07d}.huff"
            )
            with task_output(f"{folder}/{file_name}") as stream:
                n_documents, n_tokens = _write_file(
                    stream,
                    chain([first_slice], slices),
                    code,
                    dtype,
                    block_ids,
                    file_ids,
                )
            yield [file_name], [n_documents], [n_tokens]

    manifest_df = map_batches(
        tokenized_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    checkpointer.release()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `start` (token offset in the corpus), `n_tokens` and `ids` packed as `<u4`."""
    folder = RunFileSystem(spark).qualify(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_task_input(f"{folder}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                for start, stop in arrays.split_by_size(
                    np.diff(token_file.bounds), _IDS_PER_BATCH
                ):
                    offsets = token_file.bounds[start : stop + 1]
                    ids = arrays.to_binary(
                        token_file.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield token_file.doc_ids[start:stop], entry["start"] + offsets[
                        :-1
                    ], np.diff(offsets), ids

    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """A random-access token file reader. Document `doc_ids[i]` covers tokens `bounds[i]:bounds[i + 1]`."""

    def __init__(self, stream: pa.NativeFile) -> None:
        trailer_offset = stream.size() - _TRAILER.size
        *sizes, magic = (
            _TRAILER.unpack(stream.read_at(_TRAILER.size, trailer_offset))
            if trailer_offset >= 0
            else (b"",)
        )
        if magic != MAGIC or len(MAGIC) + sum(sizes) != trailer_offset:
            raise StoreError("not a complete token file")
        offsets = arrays.lengths_to_offsets(np.array(sizes)) + len(MAGIC)
        code_lengths, checkpoints, doc_table = (
            stream.read_at(sizes[section], int(offsets[section]))
            for section in (1, 2, 3)
        )
        self._stream = stream
        self._code = HuffmanCode(np.frombuffer(code_lengths, np.uint8))
        self._offsets, self._firsts = (
            np.frombuffer(checkpoints, "<i8").reshape(-1, 2).T.copy()
        )
        self.doc_ids, token_counts = (
            np.frombuffer(doc_table, "<i8").reshape(-1, 2).T.copy()
        )
        self.bounds = arrays.lengths_to_offsets(token_counts)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, fetching only the blocks that contain them."""
        start_block = np.searchsorted(self._firsts, start, "right") - 1
        stop_block = np.searchsorted(self._firsts, stop)
        bit_offsets = self._offsets[start_block : stop_block + 1]
        token_offsets = self._firsts[start_block : stop_block + 1]
        start_byte = int(bit_offsets[0]) // 8
        stop_byte = (int(bit_offsets[-1]) + 7) // 8
        encoded = self._stream.read_at(stop_byte - start_byte, len(MAGIC) + start_byte)
        return self._code.decode(
            encoded, bit_offsets[:-1] - 8 * start_byte, np.diff(token_offsets)
        )[start - token_offsets[0] : stop - token_offsets[0]]


def _count_ids(tokenized_df: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", _IDS_PER_BATCH):
            partial_counts += np.bincount(
                arrays.from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    totals = (
        map_batches(tokenized_df.select("ids"), count_partition, "id int, seen long")
        .groupBy("id")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_file(
    stream: pa.NativeFile,
    batches: Batches,
    code: HuffmanCode,
    dtype: str,
    block_ids: int,
    file_ids: int,
) -> tuple[int, int]:
    """Write batches until the file is full or the input is exhausted. Return the document and token counts."""
    checkpoints = []
    doc_table = []
    n_bytes = 0
    n_tokens = 0
    stream.write(MAGIC)
    for batch in batches:
        ids, doc_offsets = arrays.from_binary(batch["ids"], dtype)
        encoded, bit_offsets = code.encode(ids)
        stream.write(encoded)
        block_starts = np.arange(0, len(ids), block_ids)
        checkpoints.append(
            np.column_stack(
                [8 * n_bytes + bit_offsets[block_starts], n_tokens + block_starts]
            )
        )
        doc_table.append(
            np.column_stack([batch["doc_id"].to_numpy(), np.diff(doc_offsets)])
        )
        n_bytes = n_bytes + len(encoded)
        n_tokens = n_tokens + len(ids)
        if n_tokens >= file_ids:
            break
    checkpoints.append([[8 * n_bytes, n_tokens]])
    sections = [
        code.lengths.tobytes(),
        *(
            np.vstack(table).astype("<i8").tobytes()
            for table in (checkpoints, doc_table)
        ),
    ]
    stream.write(
        b"".join(sections) + _TRAILER.pack(n_bytes, *map(len, sections), MAGIC)
    )
    return sum(map(len, doc_table)), n_tokens
