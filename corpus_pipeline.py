"""From raw documents to packed training sequences, in four stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's full output.
Its result is written as Parquet to the shared directory and read back, so losing an executor never
requires recomputing more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from billfold.llm import queries
from billfold.llm.jaccard import without_near_duplicates
from billfold.llm.packing import chunk_documents, pack_pieces
from billfold.llm.quality import select_documents
from billfold.llm.repeats import deduplicate_passages
from billfold.llm.runtime import stored
from billfold.session import build_session
from billfold.sources.scratch import keeping_last_table


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop blank documents and those that the ordinal classifier labels as junk or toxic."""
    return select_documents(
        docs, queries.fit_quality_model(spark, sf_dir), queries.CLEAN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return deduplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = chunk_documents(
        docs, queries.byte_tokenizer(), queries.SEQUENCE_TOKENS, queries.END_ID
    )
    return pack_pieces(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_filter", keep_clean_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = queries.read_documents(spark, sf_dir)
    with keeping_last_table(spark):
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
