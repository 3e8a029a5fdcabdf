"""Test one-permutation MinHash estimates against the exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from nightyield.llm.batches import TokenizedWords, mix64
from nightyield.llm.fingerprints import (
    OnePermutationMinHash,
    longs_to_hex,
    with_fingerprints,
)
from tests.building import column, make_df, values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_colliding_columns,
    random_text,
)

pytestmark = pytest.mark.usefixtures("spark")


def jaccard(*texts: str) -> float:
    left, right = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(
    pairs: list[tuple], scheme: OnePermutationMinHash
) -> np.ndarray:
    df = make_df(
        "at int, one string, other string", [(i, *pair) for i, pair in enumerate(pairs)]
    ).coalesce(2)
    df = df.select(
        "at", *(scheme.fingerprint(name).alias(name) for name in ("one", "other"))
    )
    return np.array(
        column(
            df.withColumn("likeness", scheme.likeness("one", "other")),
            "likeness",
            by="at",
        )
    )


@pytest.mark.parametrize(
    "scheme", [OnePermutationMinHash(), OnePermutationMinHash(bins=1024, bits=1)]
)
def test_similarity_estimate_is_unbiased_at_low_and_full_bin_occupancy(scheme):
    cases = [
        (num_words, overlap)
        for num_words in (10, 40, 3000)
        for overlap in (0.6, 0.9)
        for _ in range(20)
    ]
    pairs = [
        tuple(
            f"{random_text(i, int(num_words * overlap))} {random_text(i + seed_offset, num_words - int(num_words * overlap))}"
            for seed_offset in (500, 900)
        )
        for i, (num_words, overlap) in enumerate(cases)
    ]
    errors = (
        estimate_similarities(pairs, scheme) - [jaccard(*pair) for pair in pairs]
    ).reshape(-1, 20)
    assert np.abs(errors.mean(axis=1)).max() < 0.025 and np.abs(errors).mean() < 0.035


@pytest.mark.parametrize("length", [5, 12, 300])
def test_fingerprint_matches_reference_binning_densification_and_packing(length):
    def mix_scalar(value: int) -> int:
        return int(mix64(np.array([value], np.uint64))[0])

    text = random_text(length, length)
    minima = {}
    packed = 0
    for i in range(length - 4):
        shingle = TokenizedWords(
            pa.array([" ".join(text.split()[i : i + 5])], pa.large_string())
        )
        shingle_hash = int(shingle.hash(np.array([0]), np.array([5]))[0])
        minima[shingle_hash >> 60] = min(
            shingle_hash, minima.get(shingle_hash >> 60, shingle_hash)
        )
    for target_bin in range(16):
        source_bin = (
            target_bin
            if target_bin in minima
            else min(
                minima,
                key=lambda candidate: mix_scalar(16 * target_bin + candidate + 1),
            )
        )
        packed |= (
            mix_scalar(minima[source_bin] ^ mix_scalar(target_bin)) & 15
        ) << 4 * target_bin
    result_df = with_fingerprints(
        make_documents([(1, text)]), OnePermutationMinHash(bins=16, bits=4)
    )
    assert result_df.select(longs_to_hex("fingerprint")).first()[0] == f"{packed:016x}"


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts_of_any_length():
    long_text = random_text(1, 150_000)
    equivalent = [
        (None, ""),
        (" \n", ""),
        ("One  two", "one TWO"),
        (long_text, long_text),
    ]
    unrelated = [
        (None, "word"),
        (long_text, random_text(2, 900)),
        *((f"word{i}", f"other{i}") for i in range(60)),
    ]
    similarities = estimate_similarities(
        equivalent + unrelated, OnePermutationMinHash()
    )
    assert (
        (similarities[: len(equivalent)] == 1).all()
        and 0 <= similarities.min()
        and similarities[len(equivalent) :].max() < 0.07
    )


def test_adds_128_byte_fingerprint_and_preserves_input_columns():
    result_df = with_fingerprints(with_fingerprints(make_documents(EDGE_CASE_ROWS)))
    size_checks = values(
        result_df.select(
            longs_to_hex("fingerprint").rlike("^[0-9a-f]{256}$").alias("fits")
        )
    )
    assert preserves_colliding_columns(result_df) and size_checks == [(True,)] * len(
        EDGE_CASE_ROWS
    )
    assert values(with_fingerprints(make_documents([]))) == []
    with pytest.raises(ValueError, match="power of two"):
        OnePermutationMinHash(bits=3)
