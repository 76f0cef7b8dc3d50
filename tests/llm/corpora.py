"""Small corpora for the text operator tests. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erapanel.runtime.limits import create_local_df

Rows = Sequence[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ten ur sha bé vö dri ON pe xu ñi go Ra th".split()

# Column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "count copies digest draw epoch ids kept key n_shingles n_tokens n_words path rare root rule "
    "runs score spans start template whole words"
).split()

EDGE_CASE_ROWS: Rows = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (-3, "one\n"),
    (-2, "no break space \x00 nul\x00 É é 😀 \x1c"),
    (-1, "a row that comes twice and is long enough to fill a window of fifty bytes"),
    (-1, "a row that comes twice and is long enough to fill a window of fifty bytes"),
    (2**62, "an id with two texts: first"),
    (2**62, "an id with two texts: second"),
    (None, "a row without an id"),
]


def words(n_words: int, seed: int) -> list[str]:
    """Generate random words, including some longer than eight bytes and some with uppercase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_corpus_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a corpus DataFrame from the rows, adding every column in `CONFLICTING_COLUMNS`."""
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(partitions))


def texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its text, in ID order. For duplicate IDs, keep the maximum text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
