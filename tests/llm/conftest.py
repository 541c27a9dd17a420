import pytest
from tokenizers import Tokenizer

from cohortkit.llm import queries


@pytest.fixture(autouse=True)
def small_batches(configure):
    """Limit the Arrow batch size so tiny partitions span several batches, as large ones would."""
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "20000"})


@pytest.fixture(
    scope="session", params=[queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
)
def tokenizer_path(request) -> str:
    return queries.tokenizer_path(request.param)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text to token IDs with the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
