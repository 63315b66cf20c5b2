"""Test data for the corpus tests. All texts, insults, URLs and vectors are synthetic."""

import math
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TEXT_SCHEMA = "doc_id long, text string"
INSULTS = ("zorblat", "quimfex", "vundrik")

# Column names that collide with the operators' output and temporary columns.
CLASHING_COLUMNS = (
    *(
        "score",
        "kept",
        "size",
        "target",
        "copies",
        "class_id",
        "n_words",
        "host",
        "rule",
        "start",
    ),
    *(
        "key",
        "node",
        "parent",
        "version",
        "salts",
        "draw",
        "id",
        "other_0",
        "_key_0",
        "_salt_0",
    ),
    *(
        "_record_0",
        "_removal_0",
        "_plan_0",
        "_source_0",
        "_statistics_0",
        "_node_0",
        "a.b`c",
    ),
    *("word", "n", "weight", "rank", "items", "found", "_run_0", "_rank_0", "_found_0"),
)

_SYLLABLES = ("ba", "ne", "to", "ri", "sa", "mu", "le", "do", "pé", "ga")
_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, n_words: int = 80) -> str:
    """Generate pseudo-random text. Different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a a a a",
    "no\u00a0break\u2003wide\u3000 space\u0085 \n\n 😀😀 é\u0301 <|endoftext|> it's\x00\x1f .",
    "same\nsame\nsame \nsame\r\n\n\n#*$%&|<> x\nsame",
    "x" * 70_000,
    "tick " * 300,
    make_prose(900, 120_000),
]


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame, preserving row order."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    escaped = [
        name.replace("`", "``") for name in CLASHING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in escaped))


def assert_keeps_other_columns(rows: list[dict], *output_columns: str) -> None:
    assert all(
        row[name] == "theirs"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in output_columns
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all five tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small corpus with duplicates, shared passages, insults, low-quality text and nulls."""
    texts = [make_prose(seed) for seed in range(120)]
    texts[:30] = [
        f"{texts[n]} {INSULTS[n % 3]} {make_prose(n + 500, 5)}" for n in range(30)
    ]
    texts[30:55] = [text.replace(" ", "### ") for text in texts[30:55]]
    texts[60:70] = [f"{text}\n{make_prose(777, 60)}" for text in texts[60:70]]
    texts += [
        texts[100],
        texts[100],
        apply_random_edits(texts[101], 1, 1),
        *EDGE_CASE_TEXTS[:-1],
        make_prose(9, 9_000),
    ]
    sources = ["hot", "hot", "hot", None, "", "é", "Z", "😀", "\uffff"]
    vectors = [
        [1, 0],
        [1, 0],
        [2, 0.1],
        [0, 1],
        [0, 0],
        None,
        [],
        [1, None],
        [math.nan, 1],
        [1],
    ]
    urls = [
        None,
        "",
        "example.org/es/1",
        "HTTP://WWW.Example.ORG/es/É?x=/en/1",
        "http://example.org",
        "http://example.org?/es/",
        "http://example.org/en/12#a://b",
        "http://notexample.org/es/",
        "http://Éx.com/de/\nx",
        "http://shop.com:80/fr/",
        "://com/fr/",
    ]
    return {
        "documents": [
            (n, text, None, sources[n % 9], len(text or ""))
            for n, text in enumerate(texts)
        ],
        "labels": [(n, int(not 30 <= n < 55), int(n < 30)) for n in range(120)]
        + [(123, None, None), (124, 0, 7), (9_999, 1, 1)],
        "embeddings": [(n, vector, None) for n, vector in enumerate(vectors)],
        "pages": [
            (n, url, "<p>a</p>" if n % 2 else None) for n, url in enumerate(urls)
        ],
        "benchmark": [
            *enumerate(
                [
                    None,
                    "",
                    "?!",
                    "ONE.",
                    "a a",
                    make_prose(777, 30),
                    make_prose(5),
                    "😀😀 é\u0301",
                ],
                7,
            ),
            (100, make_prose(777, 12).upper()),
        ],
    }
