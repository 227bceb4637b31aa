import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpus
from wordweir.llm.parcels import MAX_FAN_OUT_CONF
from wordweir.session import write_and_read


@pytest.fixture(scope="session")
def relaying_spark(spark) -> SparkSession:
    """A session whose low fan-out limit forces multi-hop shuffles, as on a very large corpus."""
    session = spark.newSession()
    session.conf.set(MAX_FAN_OUT_CONF, "6")
    return session


@pytest.fixture(scope="session")
def documents() -> list[corpus.Document]:
    return corpus.make_edge_case_documents()


@pytest.fixture(scope="session")
def docs(spark, documents) -> DataFrame:
    return write_and_read(corpus.table(spark, documents))


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return write_and_read(docs.limit(0))


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
