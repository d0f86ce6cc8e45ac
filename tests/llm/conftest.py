import pytest

from cohortloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from cohortloom.llm.tokenizing import get_tokenizer_path
from tests.builders import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return get_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return get_tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def sample_texts(sample_db) -> list[tuple[int, str]]:
    return sample_db.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()


@pytest.fixture
def lopsided(spark, configure):
    """Create skewed documents (a third have null id and text) and configure Spark to treat them as a large table."""
    configure(LARGE_DATA_CONF)
    ids = spark.range(0, 6000, numPartitions=32).selectExpr(
        "IF(id % 3 > 0, id, NULL) AS doc_id"
    )
    return ids.selectExpr("doc_id", "md5(string(doc_id)) AS text")
