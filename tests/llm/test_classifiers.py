"""Tests for language identification and toxicity scoring on held-out texts, using synthetic languages and insults."""

import random
import string

import pytest

from sleetmart.llm.language import identify_languages, train_language_model
from sleetmart.llm.toxicity import score_toxicity, train_toxicity_model
from sleetmart.operators.checkpoints import create_small_dataframe
from tests.llm.brute_force import documents, random_text

SYLLABLES = {
    "aa": "ka to mi re su no",
    "bb": "sch ün ber ge re ach",
    "cc": "до ми ра но",
    "dd": "eau que oi le no",
}
INSULTS = ["grobnik", "zlurf", "wexjab"]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(5)
    rows = [
        (random_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "no letters")]
    return train_language_model(
        create_small_dataframe(spark, rows, "text string, lang string").repartition(3)
    )


def identified(spark, model, texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts)), "score", "lang"), model
    )
    return sorted(predictions_df.collect(), key=lambda row: row.doc_id)


def test_identifies_language_of_held_out_monolingual_texts(spark, language_model):
    rng = random.Random(6)
    langs = list(SYLLABLES) * 25
    predictions = identified(
        spark,
        language_model,
        [random_text(rng, rng.randint(4, 200), SYLLABLES[lang]) for lang in langs],
    )
    assert language_model.languages == tuple(SYLLABLES)
    assert [[entry.lang for entry in row.languages] for row in predictions] == [
        [lang] for lang in langs
    ]
    assert all(
        row.lang_pred == lang and 0.9 < row.score <= 1
        for row, lang in zip(predictions, langs)
    )


def test_multilingual_text_reports_language_shares_over_full_text(
    spark, language_model
):
    rng = random.Random(7)
    text = " ".join(
        random_text(rng, num_words, SYLLABLES[lang])
        for lang, num_words in [("aa", 20_000), ("dd", 10_000), ("bb", 70_000)]
    )
    (row,) = identified(spark, language_model, [text])
    assert [entry.lang for entry in row.languages] == ["bb", "aa", "dd"]
    assert [entry.share for entry in row.languages] == pytest.approx(
        [0.7, 0.2, 0.1], abs=0.01
    )
    assert row.score == pytest.approx(0.7, abs=0.01)


def test_handles_texts_with_no_letters_or_unseen_script(spark, language_model):
    *no_letters, unseen, unseen_duplicate = identified(
        spark, language_model, [None, "", "12 ?! 😀", "語", "語"]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in no_letters] == [
        ("und", 0, [])
    ] * 3
    assert (unseen.lang_pred, unseen.score) == (
        unseen_duplicate.lang_pred,
        unseen_duplicate.score,
    ) and unseen.score < 0.4
    assert unseen.lang_pred in SYLLABLES and identified(spark, language_model, []) == []


def test_empty_language_model_predicts_undetermined(spark):
    model = train_language_model(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert [
        (row.lang_pred, row.score) for row in identified(spark, model, ["words", None])
    ] == [("und", 0)] * 2


def make_comment(rng, is_toxic):
    words = random_text(rng, rng.randint(10, 300)).split()
    for _ in range(is_toxic * (1 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def random_words(rng, count):
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def score_texts(spark, model, texts):
    scored_df = score_toxicity(
        documents(spark, list(enumerate(texts)), "score", "toxic"), model
    )
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


@pytest.mark.parametrize("max_fit_rows", [10_000, 100])
def test_held_out_toxic_texts_score_high(spark, max_fit_rows):
    rng = random.Random(2)
    labels = [1, 0, 0, 0, 0] * 60
    rows = [(make_comment(rng, label), label) for label in labels] + [
        (None, 0),
        ("zlurf", None),
        ("zlurf", 7),
    ]
    train_df = create_small_dataframe(
        spark, rows + rows[:5], "text string, toxic int"
    ).repartition(3)
    model = train_toxicity_model(train_df, max_fit_rows=max_fit_rows)
    assert [
        int(score >= 0.3)
        for score in score_texts(
            spark, model, [make_comment(rng, label) for label in labels]
        )
    ] == labels

    long_text = random_text(rng, 50_000)
    null_score, empty_score, clean_score, toxic_suffix_score = score_texts(
        spark, model, [None, "", long_text, long_text + " GROBNIK zlurf" * 400]
    )
    assert (
        0 <= null_score == empty_score < 0.3
        and clean_score < 0.3 < toxic_suffix_score <= 1
    )
    assert score_texts(spark, model, []) == []


def test_learns_toxic_word_that_also_appears_once_in_every_long_clean_text(spark):
    rng = random.Random(3)
    short_toxic = [
        " zlurf ".join(random_text(rng, 8) for _ in range(4)) for _ in range(20)
    ]
    long_clean = [
        f"{random_text(rng, 500)} zlurf {random_text(rng, 500)}" for _ in range(40)
    ]
    short_clean = [random_text(rng, 35) for _ in range(40)]
    rows = [(text, 1) for text in short_toxic[10:]] + [
        (text, 0) for text in long_clean[10:] + short_clean[10:]
    ]
    model = train_toxicity_model(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    scores = score_texts(
        spark, model, short_toxic[:10] + long_clean[:10] + short_clean[:10]
    )
    assert [score >= 0.3 for score in scores] == [True] * 10 + [False] * 20


def test_duplicate_toxic_training_rows_do_not_change_scores(spark):
    rng = random.Random(4)
    labels = [1, 0, 0, 0, 0] * 60
    duplicate_row = (f"{' '.join(random_words(rng, 200))} {INSULTS[0]}", 1)
    rows = [(make_comment(rng, label), label) for label in labels] + [duplicate_row]
    held_out = [make_comment(rng, label) for label in labels]
    baseline_model = train_toxicity_model(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    model_with_duplicates = train_toxicity_model(
        create_small_dataframe(
            spark, rows + [duplicate_row] * 149, "text string, toxic int"
        ).repartition(5)
    )
    scores = score_texts(spark, model_with_duplicates, held_out)
    assert [int(score >= 0.3) for score in scores] == labels
    assert scores == score_texts(spark, baseline_model, held_out)


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(5)
    insults = random_words(rng, 200)
    rows = [
        (f"{random_text(rng, 10)} {insult} {random_text(rng, 10)}", 1)
        for insult in insults * 10
    ]
    train_df = create_small_dataframe(
        spark,
        rows + [(random_text(rng, 21), 0) for _ in range(6000)],
        "text string, toxic int",
    )
    held_out = [
        f"{random_text(rng, 10)} {word} {random_text(rng, 10)}"
        for word in insults + [""] * 200
    ]
    scores = score_texts(spark, train_toxicity_model(train_df), held_out)
    assert [score >= 0.3 for score in scores] == [True] * 200 + [False] * 200

    # Most insults are missing from a sample this small, but they must still raise the score.
    empty_score, *insult_scores = score_texts(
        spark, train_toxicity_model(train_df, max_fit_rows=100), ["", *insults]
    )
    assert min(insult_scores) > empty_score


@pytest.mark.parametrize(
    ("rows", "share"), [([], 0), ([("a", 0)], 0), ([("a", 1)] * 3, 0.75)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, rows, share):
    model = train_toxicity_model(
        create_small_dataframe(spark, rows, "text string, toxic int")
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([share] * 2)


def test_score_equals_class_prior_without_informative_ngrams(spark):
    model = train_toxicity_model(
        create_small_dataframe(
            spark, [("a", 1), ("b", 0), ("c", 0), ("d", 0)], "text string, toxic int"
        )
    )
    assert score_texts(spark, model, ["a", "b"]) == pytest.approx([0.25] * 2, abs=0.01)
