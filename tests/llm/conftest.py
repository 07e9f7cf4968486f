from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from martwright.llm.bpe import BytePairCodec
from martwright.llm.queries import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file()


@pytest.fixture(scope="session")
def documents(spark, medium_dir) -> DataFrame:
    return read_corpus_table(spark, medium_dir, "documents")


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    return dict(documents.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return create_df(
        spark, "doc_id bigint, text string", list(enumerate(EDGE_CASE_TEXTS))
    )
