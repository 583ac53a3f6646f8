"""Shared fixtures for small test corpora and tokenizers."""

import pytest
from tokenizers import Tokenizer

from billfold.llm.tokens import JsonTokenizer, get_vocabulary_path
from billfold.session import with_settings


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).coalesce(3)


@pytest.fixture
def small_batches(spark):
    """Limit Arrow batches to three rows so that related rows span batch boundaries."""
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.fixture(scope="session")
def byte_encoder() -> JsonTokenizer:
    return JsonTokenizer(get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def byte_ids():
    """Return a function that encodes a full text to reference token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
