"""Test the built-in queries on the test datasets against SQL, brute-force references or held-out labels."""

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sleetmart.definitions import build_query
from sleetmart.llm import queries
from tests.llm.brute_force import IDENTIFIER_PATTERNS, find_identifiers
from tests.support import assert_same_rows, data_folder

SQL_DEFINED_QUERIES = [
    "benchmark_contamination",
    "exact_duplicates",
    "near_duplicates",
    "repeated_passages",
]
EDGE_CASE_TEXTS = [None, "", " \n", "Éa Bé", "Éa bé", "éa bé", "é" * 101]


def read_rows(scale, table, *columns):
    values = pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pydict()
    return list(zip(*(values[name] for name in columns)))


def result(spark, query, expected_schema, scale="sf0.001"):
    df = query(spark, data_folder(scale))
    assert (
        ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes[1:])
        == expected_schema
    )
    return sorted(map(tuple, df.collect()))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs():
    return sorted(read_rows("sf0.001", "documents", "doc_id", "text"))


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_reference_sql(spark, tmp_path, name):
    for table in ("documents", "benchmark"):
        source = pq.read_table(f"{data_folder('sf0.001')}/{table}.parquet")
        edge_case_rows = [
            {source.column_names[0]: 10_000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ]
        extended = pa.concat_tables(
            [source, pa.Table.from_pylist(edge_case_rows, source.schema)]
        )
        pq.write_table(extended, tmp_path / f"{table}.parquet")
    with duckdb.connect() as connection:
        for path in tmp_path.iterdir():
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(build_query(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)


def test_personal_data_spans(spark, docs):
    expected = []
    for doc_id, text in docs:
        kind_counts = Counter(kind for kind, _, _ in find_identifiers(text))
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_identifiers(text)
        )
        expected.append(
            (
                doc_id,
                *(kind_counts[kind] for kind in IDENTIFIER_PATTERNS),
                digest(serialized),
                serialized,
            )
        )
    schema = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    assert result(spark, queries.personal_data_spans, schema) == expected


def test_token_counts(spark, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for _, text in docs]
    assert result(
        spark,
        queries.token_counts,
        "n_bytes bigint, n_tokens bigint, over_limit boolean",
    ) == [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(docs, counts)
    ]


def test_page_texts(spark):
    expected = []
    for page_id, url, page in sorted(
        read_rows("sf0.01", "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        result(
            spark,
            queries.page_texts,
            "url string, text string, n_chars bigint",
            "sf0.01",
        )
        == expected
    )


def test_source_mix(spark):
    actual = result(
        spark,
        queries.source_mix,
        "size bigint, source_size bigint, target double, taken bigint",
        "sf0.01",
    )
    sources = dict(read_rows("sf0.01", "documents", "doc_id", "source"))
    targets = {}
    totals = Counter()
    for doc_id, size, source_size, target, sampled_size in actual:
        assert sampled_size in (0, size, 2 * size) and target <= 2 * source_size
        targets[sources[doc_id]] = target
        totals[sources[doc_id]] += sampled_size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row[1] for row in actual))
    assert dict(totals) == pytest.approx(targets, abs=0.5)


def test_held_out_language_accuracy(spark):
    actual = result(
        spark,
        queries.document_languages,
        "held_out boolean, lang_pred string, score double",
        "sf0.01",
    )
    labels = dict(read_rows("sf0.01", "documents", "doc_id", "lang"))
    assert [row[:2] for row in actual] == [
        (key, zlib.crc32(str(key).encode()) % 3 == 1) for key in sorted(labels)
    ]
    correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in actual
        if held_out
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_held_out_toxicity_precision_and_recall(spark):
    actual = result(
        spark,
        queries.toxicity_scores,
        "held_out boolean, score double, predicted int",
        "sf0.1",
    )
    labels = dict(read_rows("sf0.1", "labels", "doc_id", "toxic"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in actual
    )
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out
    )
    assert confusion[1, 1] >= 19 * max(confusion[1, 0], confusion[0, 1], 1)
