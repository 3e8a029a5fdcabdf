"""Test benchmark decontamination against brute-force n-gram matching. The benchmark items are synthetic."""

import numpy as np
import pytest

from nightyield.llm import decontamination
from nightyield.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.building import make_df, values
from tests.llm.brute_force import contamination
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    sort_rows,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

LONG_ITEM = random_text(1, 25)
ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (3, "Twice, over!"),
    (4, "?!"),
    (5, None),
    (None, "an id"),
]
ROWS = [
    (1, f"Éé 😀 {LONG_ITEM.replace('a', 'A').replace(' ', '_-', 3)}. Then more."),
    (2, replace_words(LONG_ITEM, 9, 19)),
    (3, replace_words(LONG_ITEM, 12) + " twice over twice over"),
    (4, f"{random_text(2, 100_000)} {LONG_ITEM}"),
    (5, "ends in twice"),
    (6, "over it goes"),
    *EDGE_CASE_ROWS,
]


def make_benchmark(items=ITEMS):
    return with_colliding_columns(make_df("item_id bigint, text string", items))


@pytest.mark.parametrize("block_bytes", [150, 10_000])
def test_contamination_matches_brute_force_for_any_block_size(block_bytes):
    result_df = find_contamination(
        make_documents(ROWS), make_benchmark(), block_bytes=block_bytes
    ).drop("spans")
    assert values(result_df) == sort_rows(
        (doc_id, *contamination(text, ITEMS)) for doc_id, text in ROWS
    )


@pytest.mark.parametrize(
    "filter_bytes", [1, decontamination.FILTER_BYTES], ids=["full", "roomy"]
)
def test_later_blocks_scan_only_prefiltered_passages_and_find_the_same_spans(
    monkeypatch, filter_bytes
):
    items = [(i, random_text(i, 12)) for i in range(3)]
    materialised_dfs = []
    documents_df = make_documents(
        [
            (1, " é😀, ".join(text for _, text in items)),
            (2, random_text(9, 2_000)),
            (None, None),
        ]
    )
    expected = values(find_contamination(documents_df, make_benchmark(items)))
    original_materialise = decontamination.materialise
    monkeypatch.setattr(decontamination, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(
        decontamination,
        "materialise",
        lambda df: materialised_dfs.append(original_materialise(df))
        or materialised_dfs[-1],
    )
    assert (
        values(find_contamination(documents_df, make_benchmark(items), block_bytes=30))
        == expected
    )
    (passages_df,) = (df for df in materialised_dfs if "first_word" in df.columns)
    assert values(passages_df.select("document.doc_id").distinct()) == (
        [(1,), (2,)] if filter_bytes == 1 else [(1,)]
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_hasher",
        lambda _: lambda starts, ends: np.zeros(len(starts), np.uint64),
    )
    result_df = find_contamination(make_documents(ROWS[:3]), make_benchmark()).drop(
        "spans"
    )
    assert values(result_df) == [
        (doc_id, *contamination(text, ITEMS)) for doc_id, text in ROWS[:3]
    ]


def test_removes_contaminated_spans_or_drops_documents():
    documents_df = make_documents([*ROWS[:2], (7, None)])
    cleaned_df = remove_contaminated_spans(documents_df, make_benchmark())
    filtered_df = drop_contaminated(documents_df, make_benchmark())
    assert values(cleaned_df, "doc_id", "text") == [
        (1, "Éé 😀 . Then more."),
        ROWS[1],
        (7, None),
    ]
    assert values(filtered_df, "doc_id", "text") == [ROWS[1], (7, None)]
    assert preserves_colliding_columns(cleaned_df) and preserves_colliding_columns(
        filtered_df
    )


def test_handles_empty_benchmark_or_documents():
    assert values(
        find_contamination(make_documents([(1, "two words")]), make_benchmark([]))
    ) == [(1, 2, 0, [], [])]
    assert values(find_contamination(make_documents([]), make_benchmark())) == []
