"""Brute-force Python reference implementations used to verify the operators."""

import re

import numpy as np
from xxhash import xxh64_intdigest


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def contamination(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    """Return the word count, the contaminated word count and the ids of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
            )
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        size = min(len(item), 10)
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)}
        for i in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(i, i + size))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def personal_data(text: str | None) -> list[tuple[int, int, str]]:
    """Return the start, end and PII type of every email address, IP address, card number and phone number."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (*match.span(), kind) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def find_duplicate_ngrams(
    texts: dict[int, str], width: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each text's merged spans of ``width``-word n-grams that also occur in a text with a smaller id."""
    first_doc_ids = {}
    spans_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, spans in sorted(spans_by_doc.items()):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", texts[doc_id]))
        for window in (words[i : i + width] for i in range(len(words) - width + 1)):
            if (
                first_doc_ids.setdefault(
                    tuple(word[0].encode().lower() for word in window), doc_id
                )
                < doc_id
            ):
                start = (
                    spans.pop()[0]
                    if spans and spans[-1][1] > window[0].start()
                    else window[0].start()
                )
                spans.append((start, window[-1].end()))
    return spans_by_doc


def extract_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Return each word with its preferred form, root, count, neighbour count and the preferred form's count."""

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return len(shorter) + 1 == len(longer) and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    neighbours = {
        word: [
            other
            for other in counts
            if is_one_edit_apart(*sorted([word, other], key=len))
        ]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 10 * counts[word]
    }
    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word in sorted(counts)
    ]
