"""On-disk token store, sorted by document id and entropy-coded with rANS.

A store is a folder containing:

- `blocks`: Parquet files with one row per block of whole documents. Each row holds the document ids
  and lengths, the encoded stream with its checkpoints, and CRC-32s of the stored and decoded data.
  About 60 consecutive blocks share a frequency table built from all their tokens. Every row carries
  the table so that blocks decode independently; Parquet dictionary encoding stores it only once.
- `parts`: the global token offset at which each write partition starts.
- `manifest.json`: format and tokenizer metadata. It is written last and acts as the commit marker.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from holdfast.errors import InvalidDataError
from holdfast.llm import rans
from holdfast.llm.arrays import (
    expand_counts,
    from_binary,
    counts_to_offsets,
    slice_by_size,
    to_binary,
)
from holdfast.llm.columns import sanitize_text
from holdfast.llm.tokens import EncodedDocuments, Encoder
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.summaries import join_summary
from holdfast.sources.folders import Folder

FORMAT = {
    "name": "rans-tokens",
    "version": 1,
    "lanes": rans.LANES,
    "checkpoint_rows": rans.CHECKPOINT_ROWS,
    "precision": rans.PRECISION,
}

_BLOCKS_SCHEMA = """part long, position long, n_tokens long, first_doc long, last_doc long,
    doc_ids array<long>, doc_tokens array<long>, frequencies binary, checkpoints binary,
    stream binary, tokens_crc32 long, stored_crc32 long"""
_HEADER_COLUMNS = ("part", "position", "n_tokens", "doc_ids", "doc_tokens")
_ENCODED_COLUMNS = ("frequencies", "checkpoints", "stream")
# Readers load one row group at a time, and files can be split across tasks by row group.
_ROW_GROUP_BYTES = 16 << 20
_TOKENS_PER_BATCH = 1 << 21


def write_tokens(
    docs: DataFrame,
    folder: Folder,
    encoder: Encoder,
    block_tokens: int = 1 << 16,
    table_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize every row and write the tokens sorted by document id, in one shuffle and one pass.

    A block ends with the document that crosses `block_tokens`, and each frequency table covers
    about `table_tokens` tokens. Null or empty text encodes to just the end-of-document token.
    Duplicate rows are kept, ties on id are broken by a hash of the text, and null ids sort last.
    Other columns are dropped. Empty input produces a valid, empty store. A long text needs about
    20 times its size in memory.
    """
    encode = encoder.for_tasks(docs.sparkSession)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for documents in _coalesce_chunks(encode(batches), table_tokens):
            yield _encode_blocks(
                documents, block_tokens, TaskContext.get().partitionId(), position
            )
            position += len(documents.tokens)

    doc_id = col(id_column).cast("long").alias("doc_id")
    texts = docs.select(doc_id, sanitize_text(text_column).alias("text"))
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    writer = sorted_texts.mapInArrow(compress, _BLOCKS_SCHEMA).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        (folder / "blocks").path, compression="uncompressed"
    )

    parts = _read_blocks(folder).groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = with_running_totals(
        parts, ["part"], sums=["tokens"], largest_group=parts.count()
    )
    (folder / "parts").write_table(
        parts.selectExpr("part", "running_tokens - tokens AS before")
    )
    tokenizer_hash = hashlib.sha256(encoder.definition.encode()).hexdigest()
    manifest = {
        "format": FORMAT,
        "tokenizer_sha256": tokenizer_hash,
        "end_id": encoder.end_id,
    }
    (folder / "manifest.json").write_document(manifest)


def read_tokens(folder: Folder, between: tuple[int, int] | None = None) -> DataFrame:
    """Return one row per stored document, with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian uint32 values.
    If `between` is given, blocks outside that inclusive range of document ids are pruned. The
    read fails on a checksum mismatch.
    """
    manifest = (folder / "manifest.json").read_document("the token store")
    if manifest["format"] != FORMAT:
        raise InvalidDataError(
            f"{folder.path} has another format: {manifest['format']}"
        )
    blocks = join_summary(
        _read_blocks(folder), (folder / "parts").read_table("its index"), ["part"]
    )
    if between:
        blocks = blocks.where(col("last_doc") >= between[0])
        blocks = blocks.where(col("first_doc") <= between[1])

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["frequencies"]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                block_group = batch[start:end]
                for rows in slice_by_size(
                    block_group["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
                ):
                    yield _decode_blocks(block_group[rows])

    documents = blocks.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.where(col("doc_id").between(*between)) if between else documents


def _read_blocks(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_BLOCKS_SCHEMA).parquet((folder / "blocks").path)


def _coalesce_chunks(
    chunks: Iterable[EncodedDocuments], min_tokens: int
) -> Iterator[EncodedDocuments]:
    """Merge consecutive chunks until each has at least `min_tokens`. The last may be smaller."""

    def concat_chunks(group: list[EncodedDocuments]) -> EncodedDocuments:
        doc_ids, tokens, offsets = zip(*group, strict=True)
        sizes = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        return EncodedDocuments(
            pa.concat_arrays(doc_ids), np.concatenate(tokens), counts_to_offsets(sizes)
        )

    pending, n_tokens = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_tokens += len(chunk.tokens)
        if n_tokens >= min_tokens:
            merged = concat_chunks(pending)
            pending = []
            n_tokens = 0
            yield merged
    if pending:
        yield concat_chunks(pending)


def _encode_blocks(
    documents: EncodedDocuments, block_tokens: int, partition_id: int, position: int
) -> pa.RecordBatch:
    doc_ids, tokens, offsets = documents
    doc_slices = slice_by_size(np.diff(offsets), block_tokens)
    doc_bounds = np.array(
        [*(rows.start for rows in doc_slices), len(doc_ids)], np.int32
    )
    token_bounds = offsets[doc_bounds]
    frequency_table = rans.frequency_table(tokens)
    encoded = rans.encode(frequency_table, tokens, np.diff(token_bounds))
    blocks = pa.record_batch(
        {
            "part": np.full(len(doc_slices), partition_id),
            "position": position + token_bounds[:-1],
            "n_tokens": np.diff(token_bounds),
            "first_doc": doc_ids.take(doc_bounds[:-1]),
            "last_doc": pa.array(
                [pc.max(doc_ids[rows]).as_py() for rows in doc_slices], pa.int64()
            ),
            "doc_ids": pa.ListArray.from_arrays(doc_bounds, doc_ids),
            "doc_tokens": pa.ListArray.from_arrays(doc_bounds, np.diff(offsets)),
            "frequencies": [frequency_table] * len(doc_slices),
            "checkpoints": to_binary(encoded.checkpoints, encoded.checkpoint_offsets),
            "stream": to_binary(encoded.words, encoded.word_offsets),
            "tokens_crc32": _token_checksums(tokens, token_bounds),
        }
    )
    return blocks.append_column("stored_crc32", pa.array(_stored_checksums(blocks)))


def _decode_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Decode blocks that share a frequency table."""
    _verify_checksums(blocks, "stored_crc32", _stored_checksums(blocks))
    sizes = blocks["n_tokens"].to_numpy()
    encoded = rans.Blocks(
        *from_binary(blocks["stream"], rans.WORD),
        *from_binary(blocks["checkpoints"], rans.CHECKPOINT),
    )
    tokens = rans.decode(blocks["frequencies"][0].as_py(), encoded, sizes)
    token_bounds = counts_to_offsets(sizes)
    _verify_checksums(blocks, "tokens_crc32", _token_checksums(tokens, token_bounds))

    block_idx = expand_counts(pc.list_value_length(blocks["doc_ids"]).to_numpy())[0]
    offsets = counts_to_offsets(blocks["doc_tokens"].flatten().to_numpy())
    shifts = (
        blocks["before"].to_numpy() + blocks["position"].to_numpy() - token_bounds[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": offsets[:-1] + shifts[block_idx],
            "n_tokens": np.diff(offsets),
            "ids": to_binary(tokens, offsets),
        }
    )


def _token_checksums(tokens: np.ndarray, bounds: np.ndarray) -> list[int]:
    return [zlib.crc32(tokens[start:end]) for start, end in pairwise(bounds)]


def _stored_checksums(blocks: pa.RecordBatch) -> list[int]:
    checksums = []
    for block in blocks.select([*_HEADER_COLUMNS, *_ENCODED_COLUMNS]).to_pylist():
        header = repr([block[name] for name in _HEADER_COLUMNS]).encode()
        checksums.append(
            zlib.crc32(b"".join([header, *(block[name] for name in _ENCODED_COLUMNS)]))
        )
    return checksums


def _verify_checksums(blocks: pa.RecordBatch, column: str, actual: list[int]) -> None:
    corrupt_blocks = blocks.filter(blocks[column].to_numpy() != actual)
    if len(corrupt_blocks):
        location = (
            f"part {corrupt_blocks['part'][0]}, token {corrupt_blocks['position'][0]}"
        )
        raise InvalidDataError(
            f"the block at {location} is damaged: {column} does not match"
        )
