"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Each text is loaded in
full, and a long one needs roughly 25 times its size in memory. Null text is treated as empty,
duplicate rows are dropped, and empty input produces no sequences.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from holdfast.llm import queries
from holdfast.llm.columns import isolate_columns
from holdfast.llm.mixing import plan_mix, repeat_copies
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack_sequences
from holdfast.llm.repeated_spans import remove_repeated_spans
from holdfast.session import is_local_mode, start_session
from holdfast.shipping import distribute_package
from holdfast.sources.tables import TableCatalog
from holdfast.sources.versions import latest, publish


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in `sf_dir`."""
    df, restore_columns = isolate_columns(docs, "text")
    scored = queries.toxicity_model(spark, sf_dir).score(df)
    return restore_columns(scored.where(col("score") < queries.TOXICITY_THRESHOLD))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans after their first occurrence and drop documents emptied as a result."""
    df, restore_columns = isolate_columns(docs, "doc_id", "text", "n_chars")
    deduped = remove_repeated_spans(df).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in df.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return restore_columns(deduped)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match the target mix. Copies keep the original ID."""
    df, restore_columns = isolate_columns(docs, "doc_id", "text", "source")
    return restore_columns(repeat_copies(plan_mix(df, **queries.MIX_PARAMS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences whose lengths are powers of two."""
    return queries.with_piece_digests(
        pack_sequences(docs, queries.load_encoder(queries.PACKED_END_ID))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("repeated_spans", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each result is written under its stage name and read back."""
    docs = TableCatalog(spark, sf_dir).raw("documents")
    with publish(spark, output) as folder:
        for name, stage in STAGES:
            docs = (folder / name).write_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the published output path."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish a new version in"
    )
    args = parser.parse_args(argv)
    spark = start_session("holdfast-corpus")
    if not is_local_mode(spark):
        distribute_package(spark)
    run(spark, args.data, args.output)
    print(latest(spark, args.output).path)


if __name__ == "__main__":
    main()
