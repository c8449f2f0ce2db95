"""Pure-Python reference implementations of the exact operators, and helpers for generating synthetic test data."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sleetmart.operators.checkpoints import create_small_dataframe

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi re su no pa li de vo"
) -> str:
    """Generate ``num_words`` random words, each made of one to four of the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame, adding ``extra_columns`` and ``a.b`` to test name handling."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr(
        "*", *(f"'old' AS `{name}`" for name in [*extra_columns, "a.b"])
    )


def measure_contamination(
    text: str | None, items: Sequence[tuple], window: int = 10
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    for item_id, item in items:
        item = tokenize(item)
        for ngram in {
            item[start : start + window]
            for start in range(max(len(item) - window + 1, bool(item)))
        }:
            for pos in (
                pos
                for pos in word_positions[ngram[0]]
                if words[pos : pos + len(ngram)] == ngram
            ):
                hit_positions.update(range(pos, pos + len(ngram)))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def near_groups(rows: Sequence[tuple], threshold: Fraction) -> list[tuple]:
    """Return each row's ``doc_id``, shingle count, connected component's minimum ID and whether the two IDs match."""

    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            overlap = len(shingles & shingle_sets[j]) if labels[i] != labels[j] else 0
            if overlap and overlap >= threshold * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    min_ids = [
        min(
            doc_id
            for (doc_id, _), other_label in zip(rows, labels)
            if other_label == label
        )
        for label in labels
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def without_repeats(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's byte ranges covered by repeated substrings of ``length`` bytes, and its remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], remaining)
        )
    return results


def find_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid email, IP, card or phone match, sorted by start, then pattern order."""

    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
