"""Tests for spelling variants against an all-pairs reference. The words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest

from nightyield.llm.spelling import group_variants, find_spelling_variants
from nightyield.operators import relational
from tests.building import make_df, values
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_ROWS, make_documents, with_colliding_columns


def make_vocabulary(counts: dict[str, int]):
    return with_colliding_columns(make_df("word string, n bigint", counts.items()))


@pytest.mark.parametrize("trie_words", [10_000, 150, 12])
def test_groups_match_brute_force_regardless_of_trie_partitioning(spark, trie_words):
    # "a", "k" and "u" share a letter group, so substituting one for another leaves the group counts unchanged.
    rng = random.Random(trie_words)
    words = ["".join(rng.choices("akubéc😀", k=rng.randint(0, 5))) for _ in range(900)]
    counts = {word: rng.choice([2, 2, 20, 25, 200, 2000]) for word in words}
    variants_df = group_variants(make_vocabulary(counts), trie_words=trie_words)
    assert values(variants_df) == brute_force.spelling_variants(counts)


def test_anagram_leaf_split_across_tasks_finds_all_pairs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    anagrams = ["".join(letters) for letters in permutations("abcdef")]
    counts = dict.fromkeys(anagrams, 40) | {word[1:]: 3 for word in anagrams[::9]}
    counts |= {word.replace("c", "x"): 400 for word in anagrams[::7]}
    assert values(
        group_variants(make_vocabulary(counts), trie_words=100)
    ) == brute_force.spelling_variants(counts)


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"x" * (7 + step): 2 * 10**step for step in range(7)}
    counts = chain | {
        "tiedword": 5,
        "tiedwörd": 50,
        "tiedwurd": 50,
        "closely": 5,
        "closelu": 49,
        "lcosely": 900,
    }
    actual = {
        row[0]: row[1:] for row in values(group_variants(make_vocabulary(counts)))
    }
    assert actual["x" * 7] == ("x" * 8, "x" * 13, 2, 1, 20)
    assert actual["tiedword"] == ("tiedwurd", "tiedwurd", 5, 2, 50)
    assert actual["closely"] == (None, "closely", 5, 1, None)


def test_extracts_words_from_full_text_and_edge_case_rows(spark):
    long_word = "ab" * 3000
    texts = [
        "Spelling, SPELLING;spelling7" * 7
        + " speling speling once-seenword short short",
        "Élégance élégance " * 2,
        "filler " * 50_000 + f"{long_word} {long_word} {long_word}c {long_word}c",
    ]
    rows = [
        *enumerate(texts),
        (None, "without"),
        (7, "repeated"),
        (7, "repeated"),
        *EDGE_CASE_ROWS,
    ]
    counts = Counter(
        word
        for _, text in rows
        for word in brute_force.extract_words(text)
        if len(word) >= 7
    )
    expected = brute_force.spelling_variants(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert values(find_spelling_variants(make_documents(rows))) == expected
    assert {("speling", "spelling"), ("Élégance", None), ("repeated", None)} < {
        row[:2] for row in expected
    }


def test_handles_empty_input_and_requires_ratio_above_one(spark):
    variants_df = find_spelling_variants(make_documents([]))
    assert (variants_df.columns, values(variants_df)) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )
    with pytest.raises(ValueError, match="ratio"):
        find_spelling_variants(make_documents([]), ratio=1)
