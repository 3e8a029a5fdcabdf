"""Test the shared operator helpers against plain Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from nightyield.llm import spans
from nightyield.llm.batches import (
    TokenizedWords,
    map_text_slices,
    shingle_ranges,
    slice_texts,
)
from nightyield.llm.components import EDGE_SCHEMA, connected_components
from nightyield.llm.frames import materialise
from nightyield.session import map_concurrently, get_shared_folder
from tests.building import make_df, values
from tests.llm.building import find_components

pytestmark = pytest.mark.usefixtures("spark")

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_slices_keep_every_text_whole_and_in_order():
    texts = ["a" * size for size in (0, 5000, 3, 20_000, 1)] + [None]
    slices = [
        text_slice.to_pylist()
        for text_slice in slice_texts(pa.array(texts), budget=8192)
    ]
    assert len(slices) > 1 and sum(slices, []) == [text or "" for text in texts]


def test_shingle_hashes_are_position_independent():
    words = TokenizedWords(
        pa.array(["é One  two", "", "x y\tone TWO", "two one"], pa.large_string())
    )
    starts, ends, bounds = shingle_ranges(words.bounds[:-1], words.bounds[1:], 2)
    hashes = words.hash(starts, ends).tolist()
    assert (
        bounds.tolist() == [0, 2, 2, 5, 6]
        and hashes[1] == hashes[4]
        and len(set(hashes)) == 5
    )
    offsets = words.positions(np.array([1, 5]), np.array([3, 7]))
    assert (offsets["start"].tolist(), offsets["end"].tolist()) == ([2, 4], [10, 11])


def test_spans_are_merged_and_replaced_across_blocks_of_text():
    rng = random.Random(1)
    text = "".join(rng.choices("ab\n😀é", k=5000))
    input_spans = [
        {"start": start, "end": start + rng.randint(1, 40)}
        for start in rng.choices(range(4950), k=150)
    ]
    input_spans += [
        {"start": 1000, "end": 3072},
        {"start": 4999, "end": 5000},
        {"start": 0, "end": 1},
    ]
    cases = [(text, input_spans), ("as it is", []), (None, [])]
    df = make_df("text string, marked array<struct<start: int, end: int>>", cases)
    df = df.withColumn("marked", spans.merge_spans(col("marked")))
    remaining_text = spans.replace_spans(col("text"), col("marked"), lambda _: lit(""))
    removed_offsets = {
        offset for span in input_spans for offset in range(span["start"], span["end"])
    }
    assert values(
        df.select(
            spans.total_span_length(col("marked")).alias("gone"),
            remaining_text.alias("rest"),
        )
    ) == [
        (0, None),
        (0, "as it is"),
        (
            len(removed_offsets),
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            ),
        ),
    ]


def test_replace_spans_output_can_be_passed_directly_to_map_text_slices():
    df = make_df(
        "text string, marked array<struct<start: int, end: int>>",
        [("abcd", [{"start": 0, "end": 1}])],
    )
    cleaned_df = df.repartition(2).select(
        spans.replace_spans(col("text"), col("marked"), lambda _: lit("")).alias("text")
    )
    assert values(
        cleaned_df.select(
            map_text_slices(
                "text", lambda texts: pc.binary_length(texts), "long"
            ).alias("size")
        )
    ) == [(3,)]


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_pair_graphs_for_any_task_size(
    links_per_task,
):
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(500, -i) for i in range(1, 60)]
        + [(700, 701), (701, 700)]
    )
    labels = dict(
        values(
            connected_components(
                make_df(EDGE_SCHEMA, [*edges, (900, 900)]), links_per_task
            )
        )
    )
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == expected
    assert all(label in expected[node] for node, label in labels.items())


def test_materialise_writes_to_shared_folder_and_preserves_session_config(
    spark, configure
):
    configure(STATE_STORE_PROVIDER_KEY, "")
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    original_conf = spark.conf.getAll
    for materialised_df in map_concurrently(
        spark, lambda size: materialise(spark.range(size)), [9, 100_000, 9, 9]
    ):
        assert all(
            get_shared_folder(spark).removeprefix("file:") in path
            for path in materialised_df.inputFiles()
        )
    assert spark.conf.getAll == original_conf
