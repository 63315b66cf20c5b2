"""Test that token IDs round-trip exactly through encoding, packing and storage."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from holdfast.errors import MissingInputError
from holdfast.llm import rans
from holdfast.llm.packing import pack_sequences
from holdfast.llm.token_store import read_tokens, write_tokens
from holdfast.llm.tokens import Encoder
from tests.compare import collect_rows
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, "twice"),
    (-5, "twice"),
    (None, "nameless"),
]


def unpack_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["ids"], "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memory", [100, 1 << 20], ids=["outgrown", "ample"])
def test_encoder_cache_does_not_change_token_ids(
    spark, tokenizer_path, monkeypatch, name, memory
):
    monkeypatch.setattr("holdfast.llm.tokens._MEMORY_BYTES", memory)
    path = str(Path(tokenizer_path).with_name(name))
    rng = random.Random(3)
    parts = [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'sé1.😀語"]
    parts += [" ", "'ll", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2_000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for _, tokens, offsets in Encoder(path, 7).for_tasks(spark)([batch, batch]):
        actual = [doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:-1])]
        assert actual == [[*encoding.ids, 7] for encoding in expected]


def test_splits_documents_into_power_of_two_sequences(spark, tokenizer_path, token_ids):
    docs = made_up.with_clashing_columns(
        made_up.frame(spark, [(99, " a" * 42), *EDGE_CASE_ROWS])
    )
    rows = collect_rows(
        pack_sequences(docs, Encoder(tokenizer_path, 0), 16).orderBy("sequence_id")
    )
    assert [row["sequence_id"] for row in rows] == list(range(len(rows)))
    assert [row["length"] for row in rows[::-1]] == sorted(
        len(unpack_token_ids(row)) for row in rows
    )
    chunks = [(row["start"], row["length"]) for row in rows if row["doc_id"] == 99]
    assert chunks == [(0, 16), (16, 16), (32, 8), (40, 2), (42, 1)]
    for doc_id, text in EDGE_CASE_ROWS:
        actual = [
            token
            for row in rows
            if row["doc_id"] == doc_id
            for token in unpack_token_ids(row)
        ]
        expected = [*token_ids(text), 0]
        assert (
            actual == expected
            if doc_id != -5
            else sorted(actual) == sorted(2 * expected)
        )


def test_max_sequence_length_must_be_power_of_two(spark, tokenizer_path):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(made_up.frame(spark, []), Encoder(tokenizer_path, 0), 1000)


@pytest.mark.parametrize("sizes", [[1], [31, 32, 33], [16_384, 1, 16_385, 70_000]])
@pytest.mark.parametrize("vocabulary", [1, 2, 1 << 20])
def test_rans_blocks_round_trip(sizes, vocabulary):
    tokens = np.random.default_rng(1).integers(0, vocabulary, sum(sizes), np.uint32)
    table = rans.frequency_table(tokens)
    sizes = np.array(sizes)
    assert (
        rans.decode(table, rans.encode(table, tokens, sizes), sizes) == tokens
    ).all()


def test_rans_compresses_near_entropy_and_decodes_from_checkpoint():
    interval = rans.LANES * rans.CHECKPOINT_ROWS
    tokens = (
        np.random.default_rng(2)
        .zipf(1.3, 6 * interval)
        .clip(0, 50_000)
        .astype(np.uint32)
    )
    table = rans.frequency_table(tokens)
    encoded = rans.encode(table, tokens, np.array([len(tokens)]))
    counts = np.unique(tokens, return_counts=True)[1]
    assert (
        32 * len(encoded.words) < 1.01 * -(counts * np.log2(counts / len(tokens))).sum()
    )
    fourth_segment = encoded._replace(
        checkpoints=encoded.checkpoints[3:4], checkpoint_offsets=np.array([0, 1])
    )
    assert (
        rans.decode(table, fourth_segment, np.array([interval]))
        == tokens[3 * interval : 4 * interval]
    ).all()


def test_token_store_reads_all_rows_or_id_range(
    spark, folder, tokenizer_path, token_ids
):
    input_rows = EDGE_CASE_ROWS + [(n, make_prose(n)) for n in range(400, 100, -1)]
    docs = made_up.with_clashing_columns(made_up.frame(spark, input_rows))
    write_tokens(
        docs, folder, Encoder(tokenizer_path, 2), block_tokens=1_000, table_tokens=1
    )
    rows = collect_rows(read_tokens(folder).orderBy("start"))
    sorted_input = sorted(input_rows, key=lambda row: (row[0] is None, row[0]))
    expected = [(doc_id, [*token_ids(text), 2]) for doc_id, text in sorted_input]
    assert [(row["doc_id"], unpack_token_ids(row)) for row in rows] == expected
    assert [row["start"] for row in rows[1:]] == list(
        np.cumsum([r["n_tokens"] for r in rows[:-1]])
    )
    range_rows = collect_rows(read_tokens(folder, between=(390, 500)).orderBy("start"))
    assert range_rows == rows[-12:-1]


@pytest.mark.parametrize("column", ["stream", "checkpoints", "frequencies"])
def test_detects_corrupted_blocks(spark, folder, tokenizer_path, column):
    write_tokens(
        made_up.frame(spark, [(1, make_prose(1, 900))]),
        folder,
        Encoder(tokenizer_path, 2),
    )
    (path,) = (
        p
        for p in Path(folder.path, "blocks").glob("*.parquet")
        if len(pq.read_table(p))
    )
    table = pq.read_table(path)
    # Flip one bit, then delete the .crc file so the file system checksum does not catch it first.
    corrupted = bytearray(table[column][0].as_py())
    corrupted[20] ^= 1
    column_index = table.column_names.index(column)
    pq.write_table(table.set_column(column_index, column, [[bytes(corrupted)]]), path)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="is damaged"):
        read_tokens(folder).collect()


def test_error_identifies_missing_input(folder):
    with pytest.raises(MissingInputError, match="token store"):
        read_tokens(folder)
    with pytest.raises(MissingInputError, match="tokenizer"):
        Encoder(folder.path, 0)
