import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, crc32, when

from perilscope.llm import language_id, queries
from perilscope.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_identifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    edge_case_rows,
    measure_peak_memory,
    random_text,
)

GERMANIC_SYLLABLES = ("sch", "ung", "ö", "ein", "tz", "ber", "keit")
ROMANCE_SYLLABLES = ("ción", "ña", "lo", "que", "rra", "os", "mi")
UNKNOWN_LANGUAGE_SYLLABLES = ("xy", "jw", "fp", "vg", "dj", "wy")


def make_labelled_docs(count, words=80):
    languages = [("north", GERMANIC_SYLLABLES), ("south", ROMANCE_SYLLABLES)] * (
        count // 2
    )
    return [
        (i, random_text(i, words, syllables), lang)
        for i, (lang, syllables) in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows_with_nulls = [
        (900, random_text(0, 500, UNKNOWN_LANGUAGE_SYLLABLES), None),
        (901, None, "south"),
    ]
    return train_language_identifier(
        documents(spark, [*make_labelled_docs(200), *rows_with_nulls])
    )


def reference_entropy(training_texts, text):
    """Compute cross-entropy under an interpolated Kneser-Ney 4-gram model, directly from the definition."""

    def extract_ngrams(text):
        padded = "   " + "".join(
            f"{word} " for word in regex.findall(r"\p{L}+", text.lower())
        )
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / 150_000
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(n) for n in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff = probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff
            )
            / sum(context_counts)
            if context_counts
            else backoff
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_reference(spark):
    training_rows = make_labelled_docs(6, words=12)
    texts_by_lang = {
        lang: [row[1] for row in training_rows if row[2] == lang]
        for lang in ("north", "south")
    }
    texts = [
        "Keitung, 12 EINÖ!",
        " loque  rra",
        "x",
        "ein que schmi ж",
        random_text(99, 30, ROMANCE_SYLLABLES),
    ]
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))),
        train_language_identifier(documents(spark, training_rows)),
    )
    for row, text in zip(predictions.collect(), texts, strict=True):
        entropies = {
            lang: reference_entropy(lang_texts, text)
            for lang, lang_texts in texts_by_lang.items()
        }
        assert row.lang_pred == min(entropies, key=entropies.get)
        assert row.cross_entropy == pytest.approx(min(entropies.values()))


@pytest.mark.parametrize("limits", [{}, {"max_grams": 400}])
def test_rare_ngrams_are_counted_in_heavily_duplicated_training_data(spark, limits):
    # The languages and their rare words are synthetic.
    duplicates = [
        (0, random_text(0, 80, GERMANIC_SYLLABLES), "north"),
        (1, random_text(1, 80, ROMANCE_SYLLABLES), "south"),
    ] * 800
    training_rows = [
        *make_labelled_docs(6, words=12),
        *duplicates,
        (7, "wyvx", "north"),
        (8, "jadp", "south"),
    ]
    texts_by_lang = {
        lang: [row[1] for row in training_rows if row[2] == lang]
        for lang in ("north", "south")
    }
    assert all(
        sum(map(len, lang_texts)) > 250_000 for lang_texts in texts_by_lang.values()
    )
    texts = ["wyvx", "jadp", "keitung wyvx", random_text(99, 5, ROMANCE_SYLLABLES)]
    trained_identifier = train_language_identifier(
        documents(spark, training_rows), **limits
    )
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), trained_identifier
    )
    for row, text in zip(sorted(predictions.collect()), texts, strict=True):
        entropies = {
            lang: reference_entropy(lang_texts, text)
            for lang, lang_texts in texts_by_lang.items()
        }
        assert row.lang_pred == min(entropies, key=entropies.get)
        assert row.cross_entropy == pytest.approx(min(entropies.values()))


@pytest.mark.parametrize("max_grams", [1, 400])
def test_join_based_predictions_match_in_memory_predictions(
    spark, without_broadcasts, max_grams
):
    training_df = documents(spark, make_labelled_docs(100))
    in_memory = train_language_identifier(training_df)
    join_based = train_language_identifier(training_df, max_grams=max_grams)
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            *(row[:2] for row in make_labelled_docs(4)),
            *2 * [(60, random_text(5, 40, UNKNOWN_LANGUAGE_SYLLABLES))],
        ],
    )

    def collect_predictions(identifier):
        rows = identify_languages(docs, identifier).collect()
        return [
            row.asDict()
            for row in sorted(
                rows, key=lambda row: (str(row.doc_id), row.cross_entropy or 0)
            )
        ]

    assert collect_predictions(join_based) == [
        pytest.approx(prediction) for prediction in collect_predictions(in_memory)
    ]
    accepted_df = drop_rejected(docs, join_based)
    assert accepted_df.dtypes == docs.dtypes
    assert row_multiset(accepted_df, "doc_id", "text") == row_multiset(
        drop_rejected(docs, in_memory), "doc_id", "text"
    )
    assert identify_languages(documents(spark, []), join_based).collect() == []
    with pytest.raises(ValueError, match="do not fit"):
        join_based.predict(pa.array(["keitung"]))


def test_rejects_unknown_languages_and_accepts_known_languages_at_any_length(
    spark, identifier
):
    known_rows = [
        (
            i,
            random_text(
                1000 + i, 1 + i, (GERMANIC_SYLLABLES, ROMANCE_SYLLABLES)[i % 2]
            ),
        )
        for i in range(300)
    ]
    unknown_rows = [
        (-1, random_text(5, 40, UNKNOWN_LANGUAGE_SYLLABLES)),
        (-2, "Это совсем другой язык"),
        (-3, "The weather is fine today."),
    ]
    docs = documents(spark, [*known_rows, *unknown_rows])
    accepted_df = drop_rejected(docs, identifier)
    assert accepted_df.dtypes == docs.dtypes
    assert row_multiset(accepted_df, "doc_id", "text") == Counter(known_rows)


def test_false_rejection_rate_matches_configured_rate(spark):
    strict_identifier = train_language_identifier(
        documents(spark, make_labelled_docs(3000, words=20)),
        false_rejection_rate=0.1,
        min_tolerance=0,
    )
    unseen_df = documents(
        spark,
        [
            (
                i,
                random_text(
                    10_000 + i, 20, (GERMANIC_SYLLABLES, ROMANCE_SYLLABLES)[i % 2]
                ),
            )
            for i in range(2000)
        ],
    )
    assert (
        0.06
        < identify_languages(unseen_df, strict_identifier).filter("rejected").count()
        / 2000
        < 0.14
    )


def test_max_grams_limits_model_size(spark):
    docs = documents(spark, make_labelled_docs(100))
    small_identifier = train_language_identifier(docs, max_grams=400)
    assert (
        sum(len(model.shares.hashes) for model in small_identifier.models.values())
        <= 400
    )
    assert row_multiset(
        identify_languages(docs, small_identifier), "doc_id", "lang_pred"
    ) == row_multiset(docs, "doc_id", "lang")


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = queries.read_documents(spark, data_dir).filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    rows = (
        queries.predicted_languages(spark, data_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_held_out_labels_are_excluded_from_training(spark):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, make_labelled_docs(40)).withColumn(
        "lang", when(is_held_out, "hidden").otherwise(col("lang"))
    )
    assert list(queries.train_default_identifier(docs).models) == ["north", "south"]


def test_returns_one_prediction_per_edge_case_row(spark, identifier):
    rows = [*edge_case_rows(), (50, "123 ... \u0301")]
    for row, (doc_id, text) in zip(
        identify_languages(documents(spark, rows), identifier).collect(),
        rows,
        strict=True,
    ):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in ("north", "south") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected, row.cross_entropy) == (
                "und",
                0,
                True,
                None,
            )


@pytest.mark.parametrize("characters", [1, 2, 3, 7, 64])
def test_scores_are_independent_of_chunk_boundaries(
    identifier, monkeypatch, characters
):
    texts = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            random_text(0, 20, GERMANIC_SYLLABLES),
            random_text(1, 20, ROMANCE_SYLLABLES),
        ]
    )
    expected = identifier.predict(texts).to_pylist()
    monkeypatch.setattr(language_id, "STRETCH_CHARACTERS", characters)
    assert identifier.predict(texts).to_pylist() == [
        pytest.approx(prediction) for prediction in expected
    ]


def test_peak_memory_is_bounded_when_scoring_long_text(identifier):
    texts = pa.array(["keitung " * 2_500_000])
    assert measure_peak_memory(lambda: identifier.predict(texts)) < 5 * texts.nbytes


def test_ties_are_broken_by_language_name(spark):
    docs = documents(
        spark, [(*row, lang) for row in edge_case_rows() for lang in ("b", "a")]
    )
    predictions = identify_languages(docs, train_language_identifier(docs))
    assert set(row_multiset(predictions, "lang_pred", "score")) == {
        ("a", 0.5),
        ("und", 0),
    }


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    untrained_identifier = train_language_identifier(documents(spark, []))
    predictions = identify_languages(
        documents(spark, [(1, "word"), (2, "42")]), untrained_identifier
    )
    assert set(row_multiset(predictions, "doc_id", "lang_pred", "rejected")) == {
        (1, "und", False),
        (2, "und", True),
    }
    assert (
        identify_languages(documents(spark, []), untrained_identifier).collect() == []
    )
