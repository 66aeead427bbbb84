"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ja ke li mo nu pä ré si to vu".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

# Synthetic edge cases: whitespace, control characters, rare scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Mixed CASE,  two  spaces and a tail ",
    "nul\x00inside \x00 and \x1c\x1f separators",
    "no break     wide　 \u0085 spaces \n\n lines",
    "ÉCOLE Straße ﬁne 漢字かな 👩‍👩‍👧 \U0010ffff",
    "<s> <unk> <0x41>  <|endoftext|> <|next segment|> it's they'll 1234567",
    "a" * 700 + " " + "=" * 300 + " " * 90 + "end",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score threshold rejected label id row rank count size digest words seeds passages original "
    "removed_words class_id kept n_links ids offset start length trains header payload scope cut"
).split()


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Sample words from a Zipf distribution to mimic natural-language frequencies."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)


def edited(rng: random.Random, words: list[str], positions: Iterable[int]) -> list[str]:
    """Return a copy of ``words`` with a substitution, insertion or deletion at each given position."""
    words = list(words)
    for position in sorted(positions, reverse=True):
        new_word = f"edit{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition DataFrame of documents from (ID, text) pairs."""
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must not confuse with its internal columns of the same name."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
