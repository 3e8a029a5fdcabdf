"""Detect and redact personally identifiable information (PII) using regex rules and learned context patterns.

Rule matches are the seeds, and the words around them form context patterns. Patterns and identifiers are scored
alternately: a pattern's confidence depends on how many of its identifiers are known to be of one kind, and an
identifier's on the trusted patterns it occurs in (Agichtein and Gravano, "Snowball", 2000). Trusted patterns then
detect identifiers that no rule matches, such as a phone number without its country code.

Detection scans the texts once. Later stages only process the much smaller set of extracted candidates.
"""

import logging
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from nightyield.llm.frames import document_key, with_document_key, materialise
from nightyield.llm.spans import let, merge_spans, replace_spans, prefix_scan, span
from nightyield.operators.relational import BROADCAST_ROWS, salted_join
from nightyield.session import tune_session

log = logging.getLogger(__name__)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = aggregate(
        transform(split(reverse(_digits(value)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(length(_digits(value)).between(16, 19), luhn_sum % 10 == 0).otherwise(
        False
    )


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


# Maps each PII kind to its regex and validator. The lookbehinds and possessive quantifiers don't change what matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
RULES: Mapping[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
}

# A candidate identifier is a sequence of digit groups, or a run of these characters containing a digit or "@".
_IDENTIFIER_CHAR = r"[A-Za-z0-9._@+/-]"
_IDENTIFIER_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHAR})(?:[+(]?[0-9]++(?:[\x20().-]{{1,2}}[0-9]++)++(?![A-Za-z@_])"
    rf"|(?=[A-Za-z._+/-]*+[0-9@]){_IDENTIFIER_CHAR}*[A-Za-z0-9])"
)

# The value after a cue: a single-line quoted string, or else everything up to the next whitespace.
_CUED_VALUE_PATTERN = r"""[ \t]*+(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|\S++)"""

# Cues are seed patterns, trusted from the start. Patterns are lowercase, have no quotes and attach punctuation to
# the preceding word. "*" is the placeholder for the identifier, which may have any format and length after a cue.
CUES = {
    f"{word}{delimiter} *": "secret"
    for word in ("password", "passwd", "secret", "token", "apikey")
    for delimiter in "=:"
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for bootstrapping context patterns."""

    iterations: int = (
        10  # maximum iterations; stops early on convergence, and logs a warning otherwise
    )
    min_confidence: float = 0.7
    doubt: float = (
        1.0  # smoothing: pseudocount of unlabelled identifiers added to every pattern
    )
    shortest_identifier: int = (
        6  # minimum length of a candidate without a cue; it must also contain a digit or "@"
    )
    context_chars: int = 48  # size of the context window on each side of an identifier
    cues: Mapping[str, str] = field(default_factory=CUES.copy)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the rule matches, plus all spans ordered by kind."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(s: Column) -> Column:
            rank = coalesce(
                nullif(array_position(lit(list(RULES)), s.kind), lit(0)),
                lit(len(RULES) + 1),
            )
            return struct(
                rank,
                s.kind,
                s.start,
                concat_ws(":", s.kind, s.start, s.end).alias("label"),
            )

        return array_join(sort_array(transform(spans, to_sortable_entry)).label, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_pii(documents).select(
        "doc_id",
        *map(count_matches, RULES),
        sha2(format_spans(col("base_spans")), 256).alias("base_sha256"),
        format_spans(concat("base_spans", "learned_spans")).alias("spans"),
    )


def find_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``base_spans`` matched by ``RULES`` and ``learned_spans`` detected from context.

    A span has ``start``, ``end`` and ``kind``. Base spans are ordered by kind, then position; they are the leftmost
    non-overlapping matches of each kind, excluding those that fail validation. Learned spans are ordered by position.
    A span after a cue covers the whole value, up to whitespace or its closing quote, even if it contains a base span;
    other learned spans overlap no span. ``seeds`` may add known identifiers of any kind, as ``value`` and ``kind``.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows are preserved, and repeated
    identifiers add no weight to a pattern. Ties between kinds resolve to the one that sorts last. Extra columns are
    ignored, and empty input returns an empty result.
    """
    return _detect_spans(documents, seeds, bootstrap).select(
        "document.doc_id", "base_spans", "learned_spans"
    )


def redact_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans found by ``find_pii`` with placeholders such as ``[EMAIL]``, keeping all rows and columns."""
    detected = _detect_spans(documents, seeds, bootstrap)
    detected = detected.select(
        "document", concat("base_spans", "learned_spans").alias("spans")
    )
    detected = materialise(
        detected.filter(size("spans") > 0)
        .distinct()
        .withColumn("spans", merge_spans(col("spans")))
    )
    can_broadcast = (
        detected.select(F.sum(size("spans"))).first()[0] or 0
    ) <= BROADCAST_ROWS
    joined = with_document_key(documents).join(
        broadcast(detected) if can_broadcast else detected, "document", "left"
    )
    redacted = replace_spans(
        col("row.text"),
        col("spans"),
        lambda s: concat(lit("["), upper(s.kind), lit("]")),
    )
    return joined.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def learn_patterns(
    mentions: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the identifiers trusted in any context, each with ``kind`` and ``confidence``.

    ``mentions`` has one row per occurrence of a ``value``, with its ``patterns`` and, if a rule matched, its ``kind``.
    """
    occurrences = mentions.groupBy("value").agg(
        count("*").alias("occurrences"), F.max("kind").alias("kind")
    )
    edges = (
        mentions.select("value", explode("patterns").alias("pattern"))
        .groupBy("value", "pattern")
        .count()
    )
    edges = salted_join(
        edges.withColumnRenamed("count", "here"), occurrences.drop("kind"), ["value"]
    )
    edges = materialise(
        edges.select(
            "value", "pattern", (col("here") / col("occurrences")).alias("share")
        )
    )
    pattern_counts = materialise(edges.groupBy("pattern").count())

    all_seeds = occurrences.select("value", "kind")
    all_seeds = (
        all_seeds
        if seeds is None
        else all_seeds.unionByName(seeds.select("value", "kind"))
    )
    all_seeds = materialise(
        _select_most_confident_kind(
            all_seeds.dropna().withColumn("confidence", lit(1.0)), "value", bootstrap
        )
    )
    kind_by_cue = create_map(
        *(lit(part) for cue in bootstrap.cues.items() for part in cue)
    ).cast("map<string, string>")
    cues = pattern_counts.select(
        "pattern",
        kind_by_cue[col("pattern")].alias("kind"),
        lit(1.0).alias("confidence"),
    ).dropna()

    def score_identifiers(confidence: Column) -> DataFrame:
        candidates = salted_join(
            edges, patterns, ["pattern"], sizes=pattern_counts
        ).withColumn("confidence", confidence)
        return _select_most_confident_kind(
            candidates.select(all_seeds.columns).unionByName(all_seeds),
            "value",
            bootstrap,
        )

    patterns, identifiers, identifier_count = cues, all_seeds, all_seeds.count()
    for _ in range(bootstrap.iterations):
        labelled_edges = salted_join(edges, identifiers, ["value"])
        support = labelled_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        precision = col("support") / (col("count") + bootstrap.doubt)
        scored = support.join(pattern_counts, "pattern").select(
            "pattern", "kind", precision.alias("confidence")
        )
        patterns = materialise(
            _select_most_confident_kind(scored.unionByName(cues), "pattern", bootstrap)
        )

        identifiers = materialise(score_identifiers(col("confidence")))
        previous_count = identifier_count
        identifier_count = identifiers.count()
        if identifier_count == previous_count:
            break
    else:
        log.warning(
            "The search for identifiers had not settled after %d iterations",
            bootstrap.iterations,
        )
    # Weight by share of occurrences, so that a string used once as a password and everywhere else as a version
    # number is only flagged where it is a password.
    return patterns, score_identifiers(col("share") * col("confidence"))


def _select_most_confident_kind(
    scored: DataFrame, key: str, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the highest-confidence kind for each key, dropping keys below ``min_confidence``."""
    trusted = scored.filter(col("confidence") >= bootstrap.min_confidence)
    return (
        trusted.groupBy(key)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(key, "best.*")
    )


def _detect_spans(
    documents: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    text = col("text").cast("string")

    def extract_all_mentions(cued_values: Column) -> Column:
        return when(
            text.rlike("[0-9@]"), _extract_mentions(text, cued_values, bootstrap)
        ).otherwise(cued_values)

    mentions = let(_extract_cued_values(text, bootstrap), extract_all_mentions)
    document_mentions = materialise(
        documents.select(document_key().alias("document"), mentions.alias("mentions"))
    )
    mentions = document_mentions.select("document", inline("mentions"))
    patterns, identifiers = learn_patterns(mentions, seeds, bootstrap)

    # Patterns contain an asterisk and identifiers don't, so both can be looked up with a single join key.
    evidence = patterns.withColumnRenamed("pattern", "clue").unionByName(
        identifiers.withColumnRenamed("value", "clue")
    )
    join_key = explode(array_append("patterns", col("value"))).alias("clue")
    unlabelled = mentions.filter(col("kind").isNull()).select(
        "document", "start", "end", join_key
    )
    learned_spans = (
        salted_join(unlabelled, evidence, ["clue"])
        .groupBy("document", "start", "end")
        .agg(max_by("kind", struct("confidence", "kind")).alias("kind"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end", "kind"))).alias("learned"))
    )

    spans = transform(
        "mentions", lambda mention: mention.dropFields("value", "patterns")
    )
    base_spans = document_mentions.select(
        "document", F.filter(spans, lambda s: s.kind.isNotNull()).alias("base_spans")
    )
    return base_spans.join(learned_spans, "document", "left").withColumn(
        "learned_spans", coalesce("learned", array())
    )


def _extract_cued_values(text: Column, bootstrap: BootstrapConfig) -> Column:
    """Extract the full value after each cue, with a null kind and the cue as its pattern."""
    cue_tokens = {
        cue: re.findall(r"[^\W\d_]+|\S", cue[:-1])
        for cue in bootstrap.cues
        if cue.endswith(" *")
    }
    cue_regexes = {
        cue: "(?iu:" + r"""[ \t"']*+""".join(map(re.escape, tokens)) + ")"
        for cue, tokens in cue_tokens.items()
    }
    any_cue_regex = rf"(?<!\p{{L}})(?:{'|'.join(cue_regexes.values()) or '(?!)'})"

    def extract_value_span(match: Column) -> Column:
        raw_value = regexp_replace(match.value, rf"\A{any_cue_regex}[ \t]*+", "")
        quote_len = raw_value.rlike(r"""(?s)\A(["']).*\1\z""").cast("int")
        value = substring(raw_value, 1 + quote_len, length(raw_value) - 2 * quote_len)
        end = match.end - quote_len
        cues = array(
            *(
                when(match.value.rlike(rf"\A{regex}"), cue)
                for cue, regex in cue_regexes.items()
            )
        )
        return span(
            end - length(value),
            end,
            kind=match.kind,
            value=value,
            patterns=array_compact(cues),
        )

    # Prefilter on each cue's trailing delimiter: most texts have none, and the check is far cheaper than the regex.
    delimiters = sorted(
        {"" if tokens[-1].isalpha() else tokens[-1] for tokens in cue_tokens.values()}
    )
    may_contain_cue = reduce(operator.or_, map(text.contains, delimiters), lit(False))
    matches = when(
        may_contain_cue,
        _extract_matches(
            text, any_cue_regex + _CUED_VALUE_PATTERN, isnotnull, None, context_chars=0
        ),
    )
    return coalesce(
        F.filter(transform(matches, extract_value_span), lambda s: s.value != ""),
        array(),
    )


def _extract_mentions(
    text: Column, cued_values: Column, bootstrap: BootstrapConfig
) -> Column:
    """Return rule matches, ``cued_values`` and candidates that overlap neither. Only rule matches have a kind."""
    min_length = bootstrap.shortest_identifier
    context_chars = bootstrap.context_chars
    base_spans = concat(
        *(
            _extract_matches(text, regex, validator, kind, context_chars)
            for kind, (regex, validator) in RULES.items()
        )
    )
    candidates = _extract_matches(
        text,
        _IDENTIFIER_PATTERN,
        lambda value: length(value) >= min_length,
        None,
        context_chars,
    )
    tagged_cued_values = transform(
        cued_values, lambda s: s.withField("kind", lit("cued"))
    )

    def select_non_overlapping(sorted_spans: Column) -> Column:
        def filter_candidates(max_ends: Column) -> Column:
            def is_disjoint_candidate(s: Column, i: Column) -> Column:
                no_overlap_before = coalesce(get(max_ends, i - 1) <= s.start, lit(True))
                no_overlap_after = coalesce(
                    get(sorted_spans, i + 1).start >= s.end, lit(True)
                )
                return s.kind.isNull() & no_overlap_before & no_overlap_after

            return F.filter(sorted_spans, is_disjoint_candidate)

        return let(prefix_scan(sorted_spans.end, greatest), filter_candidates)

    def combine_mentions(rule_matches: Column) -> Column:
        return concat(
            rule_matches,
            cued_values,
            let(
                sort_array(concat(rule_matches, tagged_cued_values, candidates)),
                select_non_overlapping,
            ),
        )

    return let(base_spans, combine_mentions)


def _extract_matches(
    text: Column,
    regex: str,
    validator: Callable[[Column], Column],
    kind: str | None,
    context_chars: int,
) -> Column:
    """Return a span for each valid regex match, with its ``kind``, ``value`` and context ``patterns``."""

    def locate_matches(segments: Column) -> Column:
        def build_mentions(ends: Column) -> Column:
            def to_mention(value: Column, i: Column) -> Column:
                width = lit(context_chars)
                kind_col = lit(kind).cast("string")
                patterns = _context_patterns(
                    right(segments.gaps[i], width), left(segments.gaps[i + 1], width)
                )
                mention = span(
                    ends[i] - length(value),
                    ends[i],
                    kind=kind_col,
                    value=value,
                    patterns=patterns,
                )
                return when(validator(value), mention)

            return F.filter(
                transform(segments.found, to_mention),
                lambda mention: mention.isNotNull(),
            )

        strides = transform(
            segments.found, lambda value, i: length(segments.gaps[i]) + length(value)
        )
        return let(prefix_scan(strides, operator.add), build_mentions)

    def split_and_locate(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, regex))
        return let(struct(matches.alias("found"), gaps.alias("gaps")), locate_matches)

    return let(regexp_extract_all(text, lit(regex), 0), split_and_locate)


def _context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build an identifier's patterns from the previous word, the previous two words, and the word on each side."""
    words = regexp_extract_all(lower(left_context), lit(r"\p{L}++\P{L}*+"), 0)
    next_word = nullif(regexp_extract(lower(right_context), r"\p{L}++", 0), lit(""))

    def build_patterns(left_words: Column) -> Column:
        last, second_last = (
            regexp_replace(try_element_at(left_words, lit(-offset)), "[\\s\"']", "")
            for offset in (1, 2)
        )
        unigram_pattern = concat(last, lit(" *"))
        patterns = array(
            unigram_pattern,
            concat(second_last, lit(" "), unigram_pattern),
            concat(unigram_pattern, lit(" "), next_word),
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    return let(words, build_patterns)
