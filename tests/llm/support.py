"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import get_dataset_folder, make_df

Document = tuple[int | None, str | None]

# The operators' own intermediate and output column names, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row serial digest identity block first_id n_bytes score statistics n_tokens secrets".split(),
    *"ids start length offset pool group size rows shard slot kept place others label".split(),
    *"component_id n_shingles spans node vector batch _range".split(),
    "a.b",
    "with space",
)

# Synthetic texts designed to expose boundary bugs when text is tokenized in segments.
EDGE_CASE_TEXTS = (
    "a  b   c\n\nd \n e\t\tf ",
    " leading and trailing \n",
    "it's  'll 've ' s I'M",
    "x  y　 \nz\u0085 w \n\nv\x1c u᠎ t",
    "before\n\n<|endoftext|>\n\nafter <|endoftext|> <|startoftext|><|endoftext|",
    "é ́e ΟΔΟΣ İstanbul ß ǅ",
    "日本語のテキスト。\n次の行 🙂🙃 👩‍👩‍👧",
    "aaaaaaaaaaaaaaaaa ------------- 1234567890 \x00\x00",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstv" for v in "aeioué"]
    separators = [" "] * 17 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, plus duplicate texts, rows and IDs."""
    return [
        (-5, generate_text(1, 40)),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "ONE"),
        (6, generate_text(2, 60)),
        (6, generate_text(2, 60)),
        (7, generate_text(2, 60)),
        (8, generate_text(3, 30)),
        (8, generate_text(4, 30)),
        (None, generate_text(3, 30)),
        (None, generate_text(5, 30)),
        (None, None),
        (9, generate_text(6, 60_000)),
        (10, "xy" * 30_000),
        (2**62, generate_text(1, 40)),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra null and conflicting columns."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return with_conflicting_columns(docs_df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a null `source` column and a constant string column for each conflicting name."""
    conflicting_columns = {name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({"source": lit(None).cast("string"), **conflicting_columns})


def load_sample_documents(name: str = "sf0.001") -> list[Document]:
    """Load the (doc_id, text) pairs of a sample dataset."""
    table = pq.read_table(f"{get_dataset_folder(name)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as deterministically sorted tuples, optionally selecting DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load a reference tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for the unsegmented text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
