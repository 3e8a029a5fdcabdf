"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Candidate pairs come from a trie of letter frequency vectors. Letters are bucketed into a few groups, and each trie
level branches on a word's letter count for one group. A single edit increments at most one of these counts and
decrements at most one. A search can therefore deviate from the word's own path by one increment and one decrement,
and only the words in the leaves it reaches need to be verified.

Spark handles the upper levels: it partitions their subtrees across tasks and routes each word to those it can reach.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from nightyield.llm.batches import (
    RangeHasher,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    slice_by_weight,
    sanitize_utf8,
)
from nightyield.llm.frames import materialise
from nightyield.operators.relational import join_lookup

# ASCII and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"

# Shorter words are often one edit away from other real words, and a single occurrence is too weak a signal.
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is mapped to a neighbour only if the neighbour is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 10

LETTER_GROUPS = 10
# Average number of words in each task's trie. Does not affect results.
TRIE_WORDS = 10_000

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEARCH_BATCH_SIZE = 1 << 16
_PAIR_SCHEMA = "word string, n long, near string, near_n long"

# Count delta that advances a search from each stage: 0 = exact path, 1 = increment used, 2 = decrement also used.
# The decrement never comes first, because such a pair is found by searching from its other word.
_CHANGE_TO_LEAVE = np.array([1, -1, 0])


def find_spelling_variants(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Build a vocabulary from ``documents`` and group its spelling variants with ``group_variants``."""
    return group_variants(
        count_words(
            extract_word_occurrences(documents, min_length), min_length, min_count
        ),
        ratio,
    )


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated. Null or empty texts produce no rows, duplicate rows and null ids are processed like
    any other, and extra columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_utf8("text"), lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    raw_word = col("run")
    word = when(
        raw_word.rlike("[A-Z]"), translate(raw_word, _UPPER_CASE, _UPPER_CASE.lower())
    ).otherwise(raw_word)
    return documents.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the occurrence count ``n`` of each distinct ``word`` that meets ``min_length`` and ``min_count``."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter((length("word") >= min_length) & (col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame,
    ratio: float = MIN_FREQUENCY_RATIO,
    trie_words: int = TRIE_WORDS,
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each distinct ``word`` with count ``n``.

    ``n_near`` is the number of neighbours: words that differ by one inserted, deleted or substituted code point.
    The most frequent neighbour (ties broken by code-point order) is the preferred spelling ``form`` if its count
    ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain
    of ``form`` links. Null words are dropped, and empty input produces an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or words could be forms of each other")
    words = materialise(
        vocabulary.select("word", col("n").cast("long")).filter(col("word").isNotNull())
    )
    symmetric_pairs = array(
        struct("word", "near", "near_n"),
        struct(
            col("near").alias("word"),
            col("word").alias("near"),
            col("n").alias("near_n"),
        ),
    )
    neighbours = (
        find_single_edit_pairs(words, trie_words)
        .select(inline(symmetric_pairs))
        .groupBy("word")
    )
    best_neighbour = F.min(struct((-col("near_n")).alias("negated_n"), "near"))
    word_stats = words.join(
        neighbours.agg(F.count("*").alias("n_near"), best_neighbour.alias("best")),
        "word",
        "left",
    )

    best_n = -col("best.negated_n")
    is_variant = (best_n >= ratio * col("n")) & (best_n > col("n"))
    word_forms = materialise(
        word_stats.select(
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("best.near")).alias("form"),
            when(is_variant, best_n).alias("form_n"),
        )
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_single_edit_pairs(words: DataFrame, trie_words: int = TRIE_WORDS) -> DataFrame:
    """Return each ``word``, ``near`` pair at edit distance 1 in a materialised vocabulary once, with both counts.

    The trie is partitioned at the first level whose subtrees have at most ``trie_words`` words. An oversized leaf,
    such as a large set of anagrams, is salted across several tasks, and its query words are replicated to all of them.
    """
    word_vectors = words.select(
        "word", "n", _frequency_vector(col("word")).alias("counts")
    )
    prefixes = transform(
        sequence(lit(0), lit(LETTER_GROUPS)), lambda depth: F.slice("counts", 1, depth)
    )
    nodes = (
        word_vectors.groupBy("counts")
        .count()
        .select(explode(prefixes).alias("node"), "count")
    )
    oversized_nodes = materialise(
        nodes.groupBy("node")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > trie_words)
    )
    max_depth, total_words = oversized_nodes.agg(
        F.max(size("node")), F.max("count")
    ).first()
    depth, num_tries = (
        (min(max_depth + 1, LETTER_GROUPS), math.ceil(total_words / trie_words))
        if total_words
        else (0, 1)
    )

    deltas = posexplode(lit(_frequency_deltas(depth)).cast("array<array<int>>")).alias(
        "move", "change"
    )
    node = array(
        *(col("counts")[level] + col("change")[level] for level in range(depth))
    ).cast("array<int>")
    queries = word_vectors.select("*", deltas).select(
        "word", "n", (col("move") == 0).alias("resident"), node.alias("node")
    )
    queries = queries.filter(~array_contains("node", -1))

    skewed_leaves = oversized_nodes.filter(size("node") == depth)
    salt_counts = skewed_leaves.select(
        "node", ceil(col("count") / trie_words).alias("shares")
    )
    num_salts = coalesce("shares", lit(1))
    with_salt_counts = join_lookup(
        queries, salt_counts, ["node"], "left", sizes=skewed_leaves
    )
    routed = with_salt_counts.withColumn(
        "share", explode(sequence(lit(0), num_salts - 1))
    ).select(
        pmod(pmod(xxhash64("node"), lit(num_tries)) + col("share"), lit(num_tries))
        .cast("int")
        .alias("trie"),
        "word",
        "n",
        (col("resident") & (pmod(xxhash64("word"), num_salts) == col("share"))).alias(
            "resident"
        ),
    )
    return (
        routed.repartitionById(num_tries, "trie")
        .groupBy("trie")
        .applyInArrow(_search_trie, _PAIR_SCHEMA)
    )


def _frequency_vector(word: Column) -> Column:
    """Count the word's letters per group, where a letter's group is its code point modulo ``LETTER_GROUPS``."""

    def increment_count(counts: Column, letter_group: Column) -> Column:
        return transform(
            counts, lambda count, group: count + (letter_group == group).cast("int")
        )

    letter_groups = transform(
        array_remove(split(word, ""), ""),
        lambda letter: F.ascii(letter) % LETTER_GROUPS,
    )
    return aggregate(
        letter_groups, array_repeat(lit(0), LETTER_GROUPS), increment_count
    )


def _frequency_deltas(depth: int) -> list[list[int]]:
    """Return the delta vectors a search may apply to the first ``depth`` counts, starting with the zero vector."""
    changed_levels = [
        (),
        *combinations(range(depth), 1),
        *combinations(range(depth), 2),
    ]
    return [
        [dict(zip(levels, (1, -1))).get(level, 0) for level in range(depth)]
        for levels in changed_levels
    ]


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a ``form`` by pointer jumping, doubling the distance every iteration."""
    chains = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = materialise(
            join_lookup(chains, chains.toDF("root", "beyond"), ["root"], "left")
        )
        chains = next_hops.select("word", coalesce("beyond", "root").alias("root"))
        if next_hops.filter(col("beyond").isNotNull()).isEmpty():
            return chains


def _search_trie(queries: pa.Table) -> pa.Table:
    """Return the single-edit pairs between this trie's query words and its indexed (``resident``) words."""
    words = (
        queries.group_by(["word", "n"], use_threads=False)
        .aggregate([("resident", "any")])
        .sort_by("word")
    )
    trie = FrequencyTrie(words["word"], words["resident_any"].to_numpy())
    query_indices, neighbour_indices = np.hstack(
        [np.empty((2, 0), np.int64), *trie.near_pairs()]
    )
    query_words = words.take(query_indices)
    neighbours = words.take(neighbour_indices)
    return pa.table(
        {
            "word": query_words["word"],
            "n": query_words["n"],
            "near": neighbours["word"],
            "near_n": neighbours["n"],
        }
    )


class FrequencyTrie:
    """A trie that indexes the ``resident`` subset of distinct, sorted ``words`` and is queried with all of them."""

    def __init__(
        self, words: pa.ChunkedArray, resident: np.ndarray, groups: int = LETTER_GROUPS
    ):
        self._letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._bounds, self._hash = sizes_to_bounds(self._lengths), RangeHasher(
            self._letters
        )
        flat_indices = (self._letters % groups).astype(np.int64) * len(
            words
        ) + bounds_to_row_indices(self._bounds)
        self._counts = (
            np.bincount(flat_indices, minlength=groups * len(words))
            .astype(np.int32)
            .reshape(groups, -1)
        )

        # Each level is a sorted array of edges, and each edge encodes a parent node id and a letter count.
        self._stride = int(self._counts.max(initial=0)) + 2
        self._levels = []
        indexed_words = np.flatnonzero(resident)
        nodes = np.zeros(len(indexed_words), np.int64)
        for counts in self._counts:
            edges, nodes = np.unique(
                nodes * self._stride + counts[indexed_words], return_inverse=True
            )
            self._levels.append(edges)

        # A single edit leaves the first or last half of a word intact, so each leaf indexes its words by both.
        self._halves = np.zeros(len(self._levels[-1]), np.int64)
        self._halves[nodes] = self._lengths[indexed_words] // 2
        keys = self._labels(indexed_words, nodes)
        order = np.argsort(keys)
        self._filed_under = keys[order]
        self._filed = np.tile(indexed_words, 2)[order]
        self._leaf_of = np.full(len(words), -1)
        self._leaf_of[indexed_words] = nodes

    def near_pairs(self) -> Iterator[np.ndarray]:
        """Yield the positions of (query word, indexed word) pairs at edit distance 1, in bounded batches."""
        for words, leaves, stages in self._reached_leaves():
            keys = self._labels(words, leaves).reshape(2, -1).T
            starts = np.searchsorted(self._filed_under, keys)
            sizes = np.searchsorted(self._filed_under, keys, "right") - starts
            for batch in slice_by_weight(
                np.arange(len(words)), sizes.sum(axis=1), _SEARCH_BATCH_SIZE
            ):
                queries = np.repeat(batch, sizes[batch].sum(axis=1))
                key_matches = self._filed[
                    concat_ranges(starts[batch].ravel(), sizes[batch].ravel())
                ]
                queries, candidates = np.divmod(
                    np.unique(queries * len(self._lengths) + key_matches),
                    len(self._lengths),
                )
                # Words in the same leaf match in both directions, so deduplicate by emitting from the first only.
                mask = (self._leaf_of[candidates] == leaves[queries]) & (
                    (stages[queries] > 0) | (words[queries] < candidates)
                )
                pairs = np.stack([words[queries], candidates])[:, mask]
                yield pairs[:, self._one_edit_apart(*pairs)]

    def _reached_leaves(self) -> Iterator[np.ndarray]:
        """Traverse the trie depth first, yielding bounded batches of (word, leaf, search stage)."""
        initial_states = np.zeros(
            (3, len(self._lengths) if len(self._filed) else 0), np.int64
        )
        initial_states[0] = np.arange(initial_states.shape[1])
        stack = [(0, initial_states)]
        while stack:
            depth, states = stack.pop()
            if states.shape[1] > _SEARCH_BATCH_SIZE:
                stack += [(depth, half) for half in np.array_split(states, 2, axis=1)]
            elif depth == len(self._levels):
                yield states
            else:
                words, nodes, stages = states
                edges = nodes * self._stride + self._counts[depth, words]
                deltas = _CHANGE_TO_LEAVE[stages]
                branch_states = np.stack([words, edges + deltas, stages + 1])[
                    :, deltas != 0
                ]
                next_states = np.hstack(
                    [np.stack([words, edges, stages]), branch_states]
                )
                children = np.searchsorted(self._levels[depth], next_states[1])
                exists = (
                    self._levels[depth].take(children, mode="clip") == next_states[1]
                )
                next_states[1] = children
                stack.append((depth + 1, next_states[:, exists]))

    def _labels(self, words: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the hash keys of all (leaf, first half of word) pairs, then of all (leaf, last half) pairs."""
        starts = self._bounds[words]
        ends = self._bounds[words + 1]
        half_lengths = self._halves[leaves]
        leaf_sides = np.concatenate([2 * leaves, 2 * leaves + 1]).astype(np.uint64)
        return mix64(leaf_sides) + np.concatenate(
            [
                self._hash(starts, starts + half_lengths),
                self._hash(ends - half_lengths, ends),
            ]
        )

    def _one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether distinct words' common prefix and suffix cover all but at most one letter of the longer."""
        min_lengths = np.minimum(self._lengths[a], self._lengths[b])
        common_lengths = np.zeros(len(a), np.int64)
        for starts, direction in ((self._bounds[:-1], 1), (self._bounds[1:] - 1, -1)):
            matching, offset = np.arange(len(a)), 0
            while len(matching := matching[min_lengths[matching] > offset]):
                left, right = (
                    self._letters[starts[side[matching]] + direction * offset]
                    for side in (a, b)
                )
                matching, offset = matching[left == right], offset + 1
                common_lengths[matching] += 1
        return common_lengths >= np.maximum(self._lengths[a], self._lengths[b]) - 1
