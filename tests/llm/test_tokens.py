"""Tests for token counting and sequence packing against direct tokenization of each full document."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightyield.llm import tokenizing
from nightyield.llm.packing import (
    EvolutionConfig,
    Island,
    chunk_documents,
    pack_chunks,
    assemble_sequences,
)
from nightyield.llm.token_counts import count_tokens
from nightyield.llm.tokenizing import resolve_tokenizer_path
from tests.building import make_df, values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SENTENCE_PIECE = "piece_bpe_32k.model"
SNIPPETS = [
    *"   \n\ta,.1<'ÉΣİ東😀 ́ \x1c\x85\x00",
    "the",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
ROWS = [
    *((i, "".join(random.Random(i).choices(SNIPPETS, k=i % 40))) for i in range(600)),
    (700, random_text(1, 20_000)),
    (701, "x" * 5_000),
    (702, " a" * 63),
    (703, " a" * 64),
    (704, "<s> marks▁of ▁▁its own </s>" + " " * 40),
    *EDGE_CASE_ROWS,
]


def encoded(name: str) -> list[tuple]:
    if name == SENTENCE_PIECE:
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return [(doc_id, model.encode(text or "")) for doc_id, text in ROWS]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL, SENTENCE_PIECE])
def test_counts_match_tokenizer_for_common_and_rare_words(name):
    byte_counts = (len((text or "").encode()) for _, text in ROWS)
    expected = [
        (doc_id, num_bytes, len(ids))
        for num_bytes, (doc_id, ids) in zip(byte_counts, encoded(name))
    ]
    assert values(
        count_tokens(make_documents(ROWS), resolve_tokenizer_path(name), common=20)
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL, SENTENCE_PIECE])
def test_chunk_token_ids_match_tokenizer_with_small_cache(name, monkeypatch, configure):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    expected = []
    for doc_id, ids in ((doc_id, [*ids, 0]) for doc_id, ids in encoded(name)):
        ends = range(len(ids), 0, -64)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert values(
        chunk_documents(make_documents(ROWS), resolve_tokenizer_path(name), capacity=64)
    ) == sort_rows(expected)


def test_sequences_contain_each_chunk_once_with_little_unused_capacity():
    chunks_df = chunk_documents(
        make_documents(ROWS), resolve_tokenizer_path(BYTE_LEVEL), capacity=64
    )
    packed_df = pack_chunks(
        chunks_df, 64, EvolutionConfig(lot_size=250, islands=2, epochs=2)
    ).persist()
    assignments = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_df.unpersist()
    total_tokens = sum(len(ids) + 1 for _, ids in encoded(BYTE_LEVEL))
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in assignments
    )
    assert (
        sum(row.length for row in assignments)
        == sum(map(len, sequences.values())) / 4
        == total_tokens
    )
    assert (
        max(map(len, sequences.values())) == 4 * 64
        and len(sequences) <= total_tokens / 64 + 5
    )


def test_unpackable_rows_get_separate_sequences():
    chunks_df = make_df(
        "length int, offset string", [(size, "x") for size in (None, 0, 10, 11, 5, 5)]
    )
    packed_df = pack_chunks(with_colliding_columns(chunks_df), 10)
    rows = values(packed_df, "length", "offset", "sequence_id")
    assert [row[:2] for row in rows] == [
        (None, 0),
        (0, 0),
        (5, 0),
        (5, 5),
        (10, 0),
        (11, 0),
    ]
    assert preserves_colliding_columns(packed_df) and len({row[2] for row in rows}) == 5


def test_counting_and_packing_handle_empty_input():
    assert (
        values(count_tokens(make_documents([]), resolve_tokenizer_path(WORD_LEVEL)))
        == []
    )
    assert (
        values(
            pack_chunks(
                chunk_documents(make_documents([]), resolve_tokenizer_path(BYTE_LEVEL))
            )
        )
        == []
    )


def test_evolution_improves_on_initial_population_without_small_items():
    lengths = np.random.default_rng(1).integers(250, 500, 900)
    island = Island(lengths, 1000, np.random.default_rng(2))
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 60)[0]
    assert (
        island.fewest_bins
        <= best.max() + 1
        < 0.98 * min(packing.max() + 1 for packing in initial_population)
    )
    for packing in (best, island.crossover(*initial_population[:2])):
        bin_loads = np.bincount(packing, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_packing_is_optimal_for_small_inputs():
    def find_min_bins(lengths: list[int], bin_loads: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(bin_loads)
        candidates = {
            (*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :])
            for i, load in enumerate((*bin_loads, 0))
        }
        return min(
            find_min_bins(lengths[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 100
        )

    for rng in map(np.random.default_rng, range(40)):
        lengths = rng.integers(18, 60, 9)
        island = Island(lengths, 100, rng)
        assert island.evolve(island.founders(4), 4, 270)[0].max() + 1 == find_min_bins(
            lengths.tolist()
        )
