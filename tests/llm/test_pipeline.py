"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from billfold.llm.queries import read_documents
from billfold.llm.runtime import stored
from tests.comparison import group_rows
from tests.llm.corpora import replace_random_words, serialize_token_ids, read_table_rows


def test_filters_synthetic_documents_at_expected_stages(
    spark, medium_dir, tmp_path, byte_ids
):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality", "toxic")
    vocabulary = " ".join(
        texts[doc_id] for doc_id, *label in labels if label == [1, 0]
    ).split()
    rng = random.Random(1)
    original, passage, *prefixes = (
        " ".join(rng.choices(vocabulary, k=n)) for n in (400, 60, 90, 90)
    )
    # Synthetic test documents: duplicates, a shared passage, spam and a null text.
    synthetic_docs = {
        5001: original,
        5002: original,
        5003: replace_random_words(rng, original, 2),
        5004: f"{prefixes[0]}({passage})",
        5005: f"{prefixes[1]}[{passage}]",
        5006: "BUY!! NOW!! " * 50,
        5007: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()
    ] * 2
    corpus = pq.read_table(f"{medium_dir}/documents.parquet")
    corpus = pa.concat_tables([corpus, pa.Table.from_pylist(rows, corpus.schema)])
    pq.write_table(corpus, tmp_path / "documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{medium_dir}/labels.parquet")

    stage_dfs = [read_documents(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], str(tmp_path))))
    source_df, *intermediate_dfs, packed_df = stage_dfs
    assert all(df.dtypes == source_df.dtypes for df in intermediate_dfs)

    filtered, deduped, passage_deduped = (
        df.select("doc_id", "text").collect() for df in intermediate_dfs
    )
    assert synthetic_docs.keys() & dict(filtered).keys() == {
        5001,
        5002,
        5003,
        5004,
        5005,
    }
    assert sorted(row.doc_id for row in deduped if row.doc_id in synthetic_docs) == [
        5001,
        5004,
        5005,
    ]
    assert [dict(passage_deduped)[i] for i in (5001, 5004, 5005)] == [
        original,
        synthetic_docs[5004],
        f"{prefixes[1]}[]",
    ]

    pieces_by_doc = group_rows(sorted(packed_df.collect()), lambda row: row.doc_id)
    reassembled = {
        doc_id: b"".join(piece.ids for piece in pieces)
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: serialize_token_ids([*byte_ids(text), 2])
        for doc_id, text in passage_deduped
    }


def test_empty_corpus(spark, small_dir, tmp_path):
    for file_name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{file_name}")[:0], tmp_path / file_name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
