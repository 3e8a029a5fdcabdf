"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "document",
    "key",
    "count",
    "spans",
    "start",
    "end",
    "ticket",
    "lot",
    "block",
    "_salt",
    "odd name",
)

# Null, empty and blank texts, a null id, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (None, "a text without an id"),
    (903, "said twice over"),
    (903, "said twice over"),
    (904, "Ünï cødé 😀 東京 x\x00y"),
    (904, "One"),
]


def make_documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and the ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(make_df("doc_id bigint, text string", rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.repartition(2).withColumns(
        {name: lit("theirs") for name in COLLIDING_COLUMNS}
    )


def preserves_colliding_columns(df: DataFrame) -> bool:
    """Return whether all ``COLLIDING_COLUMNS`` are still present as string columns."""
    return {(name, "string") for name in COLLIDING_COLUMNS} <= set(df.dtypes)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnoé") -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, replacement: str = "changed") -> str:
    """Replace the words at the given positions with ``replacement``."""
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order that ``values`` returns."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
