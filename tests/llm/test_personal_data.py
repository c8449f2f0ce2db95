"""Test PII detection rules against Python regexes, and bootstrapped pattern learning. All identifiers are synthetic."""

import random

from sleetmart.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.brute_force import documents, find_identifiers, random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    "😀é a@b.cc_d@e.ff x@y x@y.z.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.00.1 1.2.3 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 0 4111111111111111 0000",
    "+1 (555) 010-9999). +12345678 +1234567890123456 +000000000000 1.1.1.1@b.cc",
    "7" * 3000 + " " + "a." * 2000 + "@ " + "z@" + "b." * 20_000 + "c",
    "word " * 100_000 + "10.0.0.1 " * 3000,
]


def spans_by_id(df):
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in df.collect()
    }


def test_rules_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "0",
        "00",
        "18",
        "255",
        "4242",
        "424242",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "_",
        "(",
        ")",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=150)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[3])]
    result_df = find_personal_data(
        documents(spark, rows, "spans", "row", "value"), BootstrapConfig(passes=0)
    )
    assert result_df.count() == len(rows)
    rule_spans = {
        key: [span for span in spans if span[0] != "other"]
        for key, spans in spans_by_id(result_df).items()
    }
    assert rule_spans == {doc_id: find_identifiers(text) for doc_id, text in rows}
    assert {kind for spans in rule_spans.values() for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_bootstrap_propagates_from_seeds_only_through_specific_patterns(spark):
    rng = random.Random(4)
    handles = [f"user_{i}x" for i in range(6)]
    phrases = [
        *(f"Write to: name{i}@example.org" for i in range(12)),
        *(
            f"write to {identifier}"
            for identifier in [*handles, "jo [at] example [dot] org", "(555) 010-4477"]
        ),
        *(f"my alias {handle}" for handle in [*handles, "second_hand7"]),
        *(f"the seed{i}@example.org" for i in range(8)),
        *(f"order number {4242424242424200 + i}" for i in range(100)),
        *("the 1999-2004", "write to nobody", "write to 42"),
        *("the to" for _ in range(60)),
    ]
    texts = [
        f"{random_text(rng, 8)} {phrase} {random_text(rng, 8)}" for phrase in phrases
    ]
    actual = spans_by_id(find_personal_data(documents(spark, list(enumerate(texts)))))
    learned = {
        texts[key][start:end]
        for key, spans in actual.items()
        for kind, start, end in spans
        if kind == "other"
    }
    assert learned == {
        *handles,
        "jo [at] example [dot] org",
        "(555) 010-4477",
        "second_hand7",
    }
    assert (
        sum(kind == "email" for spans in actual.values() for kind, _, _ in spans) == 20
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
