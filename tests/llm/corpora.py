"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic texts covering empty values, unusual whitespace and non-ASCII scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  words\t\r\n",
    "it's 1,024 o'clock; they'll've gone   \n\n  far",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301té \ufb01n",
    "no\u00a0 break\u2003 wide\u3000 \u0085 next\x1c \x00 nul",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧 \U000e0041\U0001e4d0",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "a" * 301,
    "ab" * 150 + " " + "=" * 77,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key hash line lines dropped first _salt _arrival size words length node set_id"
    " component_id bytes offset host path rule verdict digest tokens grade severity trip n_lines"
    " kept count"
).split()

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vi", "zo", "pü", "da", "fe"]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random edits, each deleting a word or replacing it with one or two words."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(max(1, len(tokens)))
        tokens[index : index + 1] = words(rng, rng.choice([0, 1, 1, 2]))
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame shuffled into three partitions. `ids` defaults to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
