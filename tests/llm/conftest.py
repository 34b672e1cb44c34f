import pytest

from riskloom.llm.language import load_letter_pieces
from riskloom.llm.queries import LANGUAGE_VOCABULARY
from riskloom.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with a low hot-key threshold, no automatic broadcast joins and no AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.riskloom.hotKeyRows", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_documents(spark, sample_folder) -> list:
    return (
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="session")
def pieces() -> list[str]:
    return load_letter_pieces(resolve_tokenizer_path(LANGUAGE_VOCABULARY))
