"""Small test corpora. All text in this package is synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "digest row node shard bucket kind payload _salt windows leaks ids copies part score "
    "n_tokens term result lot target description _"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's  DONE, we'll see!\n\n\nNew   line\tand tab ",
    "no break and em   space\u0085next 　 wide \x1c\x00 control",
    "café café ΟΔΟΣ İstanbul ǅ ß ﬁ 각 ́lone mark",
    "emoji 👩‍👩‍👧 and 漢字かな交じり文 ١٢٣ 3.14159 1,000,000",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from words such as ``w17`` with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, duplicates, shared IDs, and long texts with and without spaces."""
    long_texts = [
        generate_text(1, 30_000),
        generate_text(2, 8_000).replace(" ", ""),
        "again " * 5_000,
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *long_texts], start=-2))
    shared_text = generate_text(3, 40)
    same_id_rows = [
        (50, shared_text),
        (50, generate_text(4, 40)),
        (None, shared_text),
        (None, None),
    ]
    return [*rows, rows[5], rows[-1], *same_id_rows]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra ``CLASHING_NAMES`` columns."""
    df = create_df(spark, "doc_id long, text string", rows).repartition(3, "doc_id")
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*cols).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)


def pack_token_ids(token_ids: Iterable[int]) -> bytes:
    """Pack token IDs as little-endian uint32 values."""
    return np.array(token_ids, "<u4").tobytes()


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )
