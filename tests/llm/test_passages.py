"""Test passage deduplication on random texts with injected duplicates."""

import random
import textwrap
from itertools import combinations

import pytest

from nightyield.llm import passages
from nightyield.llm.passages import PassageDedupConfig, remove_repeated_passages
from tests.building import values
from tests.llm.brute_force import find_duplicate_ngrams
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    find_components,
    sort_rows,
    preserves_colliding_columns,
    random_text,
)

pytestmark = pytest.mark.usefixtures("spark")

PARAGRAPH = random_text(1, 200)
SHORT = random_text(2, 50)
PASSAGES = [random_text(100 + i, 51).replace(" ", "\n", i % 2 * 40) for i in range(30)]
ROWS = [
    (1, f"Before\n{PARAGRAPH}\nAfter"),
    (2, f"😀 first\n{PARAGRAPH.replace('a', 'A')}\nlast"),
    (3, f"{replace_words(PARAGRAPH, 30, 60, 170)}\nown"),
    (None, PARAGRAPH),
    *(
        (doc_id, f"{random_text(doc_id, 70)} {SHORT} {random_text(doc_id + 10, 70)}")
        for doc_id in (4, 5)
    ),
    *[(6, f"{random_text(6, 80)}\n{random_text(6, 80)}")] * 2,
    (7, random_text(7, 80_000)),
    (8, "la " * 5_000),
    *(
        (
            base_id + i,
            f"{random_text(1000 + base_id + i, 90 + i)} {passage} {random_text(2000 + base_id + i, 90)}",
        )
        for i, passage in enumerate(PASSAGES)
        for base_id in (100, 200)
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def cleaned(spark) -> list:
    result_df = remove_repeated_passages(make_documents(ROWS))
    assert preserves_colliding_columns(result_df)
    return result_df.collect()


def test_exact_and_near_duplicate_paragraphs_are_kept_only_in_the_first_document(
    cleaned,
):
    modified_rows = sort_rows(
        (row.doc_id, row.text)
        for row in cleaned
        if row.removed_spans and (row.doc_id or 0) < 100
    )
    assert modified_rows == [(None, ""), (2, "😀 first\n\nlast"), (3, "\nown")]
    assert [row.shared_spans for row in cleaned if row.doc_id == 1] == [
        [(7, 7 + len(PARAGRAPH))]
    ]


def test_detects_all_51_word_duplicates_within_or_across_lines(cleaned):
    duplicate_rows = [row for row in cleaned if 200 <= (row.doc_id or 0) < 300]
    assert len(duplicate_rows) == len(PASSAGES)
    for row in duplicate_rows:
        ((start, end),) = row.removed_spans
        assert dict(ROWS)[row.doc_id][start:end] == PASSAGES[row.doc_id - 200]


@pytest.mark.parametrize("excerpt_words", [3, 8])
def test_overlapping_duplicate_spans_match_brute_force_with_mixed_whitespace(
    excerpt_words,
):
    rng = random.Random(5)
    source_words = [*random_text(9, 300).split(), *["la"] * 20]

    def join_random_excerpts() -> str:
        words = [
            word
            for start in rng.choices(range(320), k=4)
            for word in source_words[start : start + rng.randint(5, 30)]
        ]
        # Keep paragraphs too short for paragraph-level matching.
        separators = (
            "\n\n" if position % 9 == 0 else rng.choice([" "] * 20 + ["\t "])
            for position in range(len(words))
        )
        return "".join(map(str.__add__, words, separators))

    texts = {i: join_random_excerpts() for i in range(60)}
    texts |= {60 + i: texts[i] for i in range(5)}
    result_df = remove_repeated_passages(
        make_documents(texts.items()),
        PassageDedupConfig(min_words=12, excerpt_words=excerpt_words),
    )
    assert {
        row.doc_id: row.removed_spans for row in result_df.collect()
    } == find_duplicate_ngrams(texts, 12)


def test_rows_without_removed_spans_are_unchanged(cleaned):
    unchanged_rows = [
        row for row in ROWS if row not in ROWS[1:4] and not 200 <= (row[0] or 0) < 300
    ]
    assert sort_rows(
        (row.doc_id, row.text) for row in cleaned if not row.removed_spans
    ) == sort_rows(unchanged_rows)


def test_near_duplicate_clusters_match_all_pairs_comparison():
    rng = random.Random(3)
    texts = [
        replace_words(
            random_text(1, 100), *rng.sample(range(5, 95, 11), rng.randint(1, 5))
        )
        for _ in range(70)
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(96)} for words in map(str.split, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(70), 2)
        if len(shingles[a] & shingles[b]) >= 0.85 * len(shingles[a] | shingles[b])
    ]
    representative_ids = {
        min(component) for component in find_components(range(70), edges).values()
    }
    assert 3 < len(representative_ids) < 50

    paragraph_only_config = PassageDedupConfig(
        min_words=100,
        excerpt_words=100,
        similarity=0.85,
        recall=0.99999,
        tile_words=900,
    )
    result_df = remove_repeated_passages(
        make_documents(enumerate(texts)), paragraph_only_config
    )
    assert {
        doc_id for doc_id, text in values(result_df, "doc_id", "text") if text
    } == representative_ids


def test_detects_near_duplicates_just_above_threshold_regardless_of_line_wrapping():
    # Every 51-word window contains a changed word, and each paragraph pair shares 166 of its 206 distinct shingles.
    originals = [random_text(3000 + i, 190) for i in range(200)]
    near_duplicates = [
        textwrap.fill(replace_words(text, 35, 75, 115, 155), [70, 10_000][i % 2])
        for i, text in enumerate(originals)
    ]
    documents_df = make_documents(
        enumerate(
            [*originals, *(f"Title\n\n{text}\n\nEnd" for text in near_duplicates)]
        )
    )
    texts = [
        text
        for _, text in values(remove_repeated_passages(documents_df), "doc_id", "text")
    ]
    assert (
        texts[:200] == originals and texts[200:].count("Title\n\n\n\nEnd") >= 0.95 * 200
    )


def test_templated_paragraphs_are_compared_only_with_their_near_duplicates(monkeypatch):
    original_tiles = passages._tiles
    tile_row_counts = []
    monkeypatch.setattr(
        passages,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    templated_texts = [
        f"{random_text(4, 85)} {random_text(5000 + i, 15)}" for i in range(800)
    ]
    texts = [
        *templated_texts,
        *(replace_words(text, 99) for text in templated_texts[:50]),
    ]
    paragraph_only_config = PassageDedupConfig(
        min_words=100, excerpt_words=100, tile_words=1000
    )
    result_df = remove_repeated_passages(
        make_documents(enumerate(texts)), paragraph_only_config
    )
    assert [
        text for _, text in values(result_df, "doc_id", "text")
    ] == templated_texts + [""] * 50
    assert tile_row_counts[0] < len(texts)


def test_lsh_banding_is_tuned_to_target_recall():
    bands, rows_per_band = PassageDedupConfig().banding()
    assert bands * rows_per_band <= 40 and 1 - (
        1 - 0.8**rows_per_band
    ) ** bands >= 0.99 > 1 - (1 - 0.8**rows_per_band) ** (bands - 1)


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(make_documents([])).isEmpty()
