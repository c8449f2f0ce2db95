"""Finding personal data by rule, and more of it by the words that surround the finds, in built-in functions only.

Rules give the seeds. The words next to a seed, or next to any other token that looks like an identifier, are lexical
patterns, and patterns and identifiers form a graph. A pattern is trusted as far as its identifiers are, and an
identifier as far as its patterns are, so trust spreads from the seeds to identifiers that no rule knows (after
Agichtein and Gravano, "Snowball: extracting relations from large plain-text collections", DL 2000).
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from sleetmart.llm.scratch import ScratchSpace, store
from sleetmart.llm.spans import bind_once
from sleetmart.operators.checkpoints import build_lookup

_CONTEXT_CHARS = 80
_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted, and for how many passes trust spreads.

    A pattern needs ``min_support`` different trusted identifiers, and must stand next to some identifier in
    ``min_specificity`` of all its occurrences in the corpus. Its confidence is the trust of its identifiers against
    that trust plus one plus ``unknown_weight`` for each of the others, and must reach ``min_confidence``. The defaults
    accept a pattern with one seed in four, but not the one number in ten that passes for a card by chance.
    """

    min_support: int = 3
    min_specificity: float = 0.5
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    passes: int = 5


class IdentifierDetector(NamedTuple):
    """How to find one kind of identifier: a quick test of the text, a pattern, and a test of each match."""

    name: str
    may_occur: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        term = digit.cast("int") * (place % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    total = aggregate(terms, lit(0), lambda so_far, term: so_far + term)
    return length(_extract_digits(value)).between(12, 19) & (total % 10 == 0)


# Possessive repeats and look-behinds keep the matching linear, and off the stack, on very long runs.
RULE_DETECTORS = (
    IdentifierDetector(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierDetector(
        "ip",
        _has_digit,
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    IdentifierDetector(
        "card", _has_digit, r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number
    ),
    IdentifierDetector(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

# What an identifier of no known kind may look like: a disguised address, grouped digits, or a code or handle.
_CANDIDATE_PATTERNS = (
    r"[\w.+-]++ ?[\[({]at[\])}] ?[\w-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++)++",
    r"[\w.+-]++ at [\w-]++(?: dot [\w-]++)++",
    r"[+(]?[0-9]++(?:[ ()./-]{1,2}+(?<![./] )[0-9]++)++\w*+",
    r"(?=[\w./+#-]*?[0-9@_])[@#+]?\w++(?:[.@/+-]\w++)*+",
)
CANDIDATE_DETECTOR = IdentifierDetector(
    "other",
    lambda text: text.rlike(r"[0-9@_\])}]") | text.contains(" dot "),
    rf"(?<![\w.@/+#-])(?:{'|'.join(_CANDIDATE_PATTERNS)})",
    lambda value: length(value) >= 5,
)
_DETECTORS = (*RULE_DETECTORS, CANDIDATE_DETECTOR)


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs``, whose other columns but ``text`` are ignored.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``confidence``. The kinds
    ``email``, ``ip``, ``card`` and ``phone`` come from the rules: the leftmost matches that do not overlap within
    their kind, less those that fail their test. The kind ``other`` is learnt and never overlaps a rule's span.
    Spans are sorted by start, then by kind in this order.

    A null or empty text has no spans, and a long one is searched whole. Repeated rows each get their row, but lend a
    pattern no further support. If no pattern earns trust, the rules' spans are the whole result.
    """
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        all_matches = concat(
            *(_matches(col("text"), number) for number in range(len(_DETECTORS)))
        )
        numbered = texts.withColumn("row", monotonically_increasing_id())
        matches = scratch.store(
            numbered.select("row", "doc_id", posexplode_outer(all_matches))
        )
        mentions = scratch.store(
            _extract_mentions(matches.filter("pos IS NOT NULL").select("row", "col.*"))
        )

        trusted = _propagate_confidence(
            _build_pattern_graph(mentions, texts, bootstrap, scratch),
            bootstrap,
            scratch,
        )
        by_rule = mentions.filter("is_seed").withColumn("confidence", lit(1.0))
        found = by_rule.unionByName(
            mentions.filter("NOT is_seed").join(trusted, "value")
        )
        listed = sort_array(
            collect_list(struct("start", "kind_no", "end", "confidence"))
        )
        rows = matches.filter("pos IS NULL OR pos = 0").select("row", "doc_id")
        result = rows.join(
            found.groupBy("row").agg(listed.alias("spans")), "row", "left"
        )
        spans = coalesce(transform("spans", _label_span), array())
        return store(result.select("doc_id", spans.alias("spans")))


def _label_span(span: Column) -> Column:
    kind = array(*(lit(kind.name) for kind in _DETECTORS))[span["kind_no"]]
    return struct(
        kind.alias("kind"),
        *(span[field].alias(field) for field in ("start", "end", "confidence")),
    )


def _matches(text: Column, kind_no: int) -> Column:
    """One kind's matches in a text, each with the length of the gap before it and the text on either side."""
    kind = _DETECTORS[kind_no]

    def described(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, place: struct(
                lit(kind_no).alias("kind_no"),
                place.alias("place"),
                value.alias("value"),
                kind.is_valid(value).alias("is_valid"),
                length(gaps[place]).alias("gap"),
                substring(gaps[place], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[place + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return bind_once(
            when(size(values) > 0, split(text, kind.pattern)),
            lambda gaps: described(values, gaps),
        )

    values = when(kind.may_occur(text), regexp_extract_all(text, lit(kind.pattern), 0))
    return coalesce(bind_once(values, with_gaps), array())


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """The valid matches with their offsets, less the candidates that overlap a seed. Windows span one document."""
    in_kind = Window.partitionBy("row", "kind_no").orderBy("place")
    placed = (
        matches.repartition("row")
        .withColumn("end", F.sum(col("gap") + length("value")).over(in_kind))
        .withColumns(
            {
                "start": col("end") - length("value"),
                "is_seed": col("kind_no") < len(RULE_DETECTORS),
            }
        )
        .filter("is_valid")
    )
    # Seen from each mention's end and each seed's start in order, a seed that began earlier may still be open.
    position = when(col("is_seed"), col("start")).otherwise(col("end"))
    in_order = Window.partitionBy("row").orderBy(position, "is_seed")
    seeds_reach = F.max(when(col("is_seed"), col("end")).otherwise(0)).over(in_order)
    clear = placed.withColumn("seeds_reach", seeds_reach).filter(
        "is_seed OR seeds_reach <= start"
    )
    return clear.select(
        "row", "kind_no", "is_seed", "start", "end", "value", "before", "after"
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    bootstrap: BootstrapConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """``pattern``, ``value`` and ``is_seed`` for the patterns that are specific enough and could find something."""
    worded = mentions.select(
        "value",
        "is_seed",
        _tokenize("before").alias("before"),
        _tokenize("after").alias("after"),
    )

    def pattern(side: str, *places: int) -> Column:
        words = [try_element_at(side, lit(place)) for place in places]
        phrase = words[0] if len(words) == 1 else concat(words[0], lit(" "), words[1])
        return struct(lit(side).alias("side"), phrase.alias("phrase"))

    patterns = explode(
        array(pattern("before", -1), pattern("before", -2, -1), pattern("after", 1, 2))
    )
    edges = worded.select(patterns.alias("pattern"), "value", "is_seed").filter(
        "pattern.phrase IS NOT NULL"
    )
    edges = edges.groupBy("pattern", "value").agg(
        F.max("is_seed").alias("is_seed"), count("*").alias("mentions")
    )
    edges = scratch.store(edges)

    sizes = edges.groupBy("pattern").agg(
        count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    supported = scratch.store(
        sizes.filter(col("values") > bootstrap.min_support).select(
            "*", "pattern.phrase"
        )
    )
    if supported.isEmpty():
        return edges.limit(0)
    counted = supported.join(
        _count_phrases(texts, supported.select("phrase").distinct()), "phrase"
    )
    specific = scratch.store(
        counted.filter(col("mentions") >= bootstrap.min_specificity * col("count"))
    )
    return scratch.store(edges.join(specific, "pattern", "left_semi"))


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each phrase of one or two words occurs in the whole corpus."""
    # An outer explode spares the filter on the array's size, for which every text would be split a second time.
    words = texts.select(_tokenize("text").alias("words")).select(
        "words", posexplode_outer("words")
    )
    pair = concat("col", lit(" "), get("words", col("pos") + 1))
    occurring = words.select(stack(lit(2), "col", pair).alias("phrase"))
    wanted = build_lookup(phrases)
    if wanted.is_small:
        occurring = occurring.join(wanted.table, "phrase", "left_semi")
    return occurring.groupBy("phrase").count()


def _propagate_confidence(
    edges: DataFrame, bootstrap: BootstrapConfig, scratch: ScratchSpace
) -> DataFrame:
    """``value`` and ``confidence`` of the identifiers in the graph that are seeds or have a trusted pattern."""
    seeds = scratch.store(
        edges.filter("is_seed").select("value", lit(1.0).alias("confidence")).distinct()
    )
    trusted, known = seeds, 0
    for _ in range(bootstrap.passes):
        known, known_before = trusted.count(), known
        if known == known_before:
            break
        trust = F.sum("confidence")
        unknown = count("*") - count("confidence")
        patterns = (
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg(
                (trust / (trust + 1 + bootstrap.unknown_weight * unknown)).alias(
                    "reliability"
                ),
                count("confidence"),
            )
            .toDF("pattern", "reliability", "support")
            .filter(
                (col("reliability") >= bootstrap.min_confidence)
                & (col("support") >= bootstrap.min_support)
            )
        )
        vouched = edges.join(scratch.store(patterns), "pattern").select(
            "value", "reliability"
        )
        doubt = product(1 - col("reliability"))
        scored = (
            vouched.union(seeds).groupBy("value").agg((1 - doubt).alias("confidence"))
        )
        trusted = scratch.store(scored)
    return trusted
