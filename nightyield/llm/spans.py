"""Native expressions over spans of a text: arrays of structs with a ``start`` and an ``end``.

None takes time in the square of the number of spans, so a text may have very many.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body or its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column, **more: Column) -> Column:
    """One span. Spans sort by their start, then their end."""
    return struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in more.items()),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, the associative ``combine`` of all elements up to it, found by doubling the reach."""

    def double(partial: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            partial,
            lambda own, i: when(i < reach, own).otherwise(
                combine(partial[i - reach], own)
            ),
        )

    def scan(bound: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(bound), lit(1))).cast("int"))
        return aggregate(steps, bound, double)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """The spans in order, with those that overlap joined into the first of them."""

    def join(ordered: Column, reach: Column) -> Column:
        opens = transform(
            ordered,
            lambda own, i: when(own.start >= coalesce(get(reach, i - 1), lit(0)), i),
        )

        def extend(firsts: Column) -> Column:
            def end(group: Column) -> Column:
                return reach[coalesce(get(firsts, group + 1), size(ordered)) - 1]

            return transform(
                firsts, lambda first, group: ordered[first].withField("end", end(group))
            )

        return let(F.filter(opens, lambda first: first.isNotNull()), extend)

    def sweep(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered.end, greatest), lambda reach: join(ordered, reach)
        )

    return let(sort_array(spans), sweep)


def total_span_length(spans: Column) -> Column:
    """The total length of spans that don't overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, own: total + own.end - own.start
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The text under each span. It is cut into blocks first, as ``substring`` walks a text from its beginning."""

    def under(blocks: Column, own: Column) -> Column:
        first, last = (
            floor(edge / _BLOCK_CHARS).cast("int") for edge in (own.start, own.end)
        )
        around = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return substring(around, own.start % _BLOCK_CHARS + 1, own.end - own.start)

    in_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        in_blocks, lambda blocks: transform(spans, lambda own: under(blocks, own))
    )


def replace_spans(
    text: Column, spans: Column, by: Callable[[Column], Column]
) -> Column:
    """The text with ``by(span)`` in place of each of the ``merged`` spans. Without spans it is returned as it is."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(text))
    between = extract_span_texts(
        text, zip_with(starts, ends, lambda start, end: span(start, end))
    )
    pieces = zip_with(
        between,
        transform(spans, lambda own: by(own)),
        lambda kept, new: concat_ws("", kept, new),
    )
    return when(size(spans) > 0, array_join(pieces, "")).otherwise(text)
