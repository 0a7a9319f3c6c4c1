import pytest
from tokenizers import Tokenizer

from doortally.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes a text directly with the tokenizer and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def fragmented(spark):
    """Return a session with tiny Arrow batches, no partition coalescing and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session
