"""Tests for batches with no words, which occur when null or empty rows are clustered."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import darts
from holdfast.llm.packing import pack_sequences
from holdfast.llm.repeated_spans import remove_repeated_spans
from holdfast.llm.text_statistics import TextStatistics
from holdfast.llm.token_store import read_tokens, write_tokens
from holdfast.llm.tokens import Encoder
from holdfast.llm.toxicity import distinct_ngrams
from holdfast.llm.words import Words
from tests.llm import made_up

BLANK_ROWS = [(1, None), (2, ""), (3, None)]


@pytest.mark.parametrize("texts", [[""], ["", ""], [" \n"]])
def test_counts_are_zero_and_signatures_are_populated(texts):
    statistics = TextStatistics(pa.array(texts))
    for name in (name for name in vars(TextStatistics) if not name.startswith("_")):
        assert list(getattr(statistics, name)) == [0] * len(texts)
    signatures = darts.minhash_signatures(
        darts.shingles(Words.of(pa.array(texts)), 5, "log"), 125, 1
    )
    assert len(np.unique(signatures)) == 125
    assert len(distinct_ngrams(pa.array(texts), (5, 9))[0]) == 0


def test_span_removal_leaves_blank_rows_unchanged(spark):
    result = remove_repeated_spans(made_up.frame(spark, BLANK_ROWS))
    assert sorted(result.collect()) == [(*row, 0, 0, []) for row in BLANK_ROWS]


def test_blank_rows_encode_to_eos_token_only(spark, folder, tokenizer_path):
    docs = made_up.frame(spark, BLANK_ROWS)
    encoder = Encoder(tokenizer_path, 2)
    write_tokens(docs, folder, encoder)
    for result in (pack_sequences(docs, encoder), read_tokens(folder)):
        assert [row.ids for row in result.collect()] == [b"\x02\0\0\0"] * 3
