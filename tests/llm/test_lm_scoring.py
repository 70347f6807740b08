import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from perilscope.llm import lm_scoring, queries
from perilscope.llm.lm_scoring import END, score_texts, train_language_model
from perilscope.llm.log_bilinear import LogBilinear, Softmax
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    spy_on_calls,
)
from tests.support import session_settings


def reference_tokenize(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), END]


def reference_unigram_stats(counts, text):
    """Return the token count, in-vocabulary token count and add-one smoothed unigram score."""
    tokens = reference_tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def random_network(num_classes=7):
    rng = np.random.default_rng(0)
    network = LogBilinear(
        rng.dirichlet(np.ones(num_classes)),
        rng.normal(0, 0.7, (2 * num_classes + 2, 4)),
    )
    network.values[num_classes:, -1] = 0
    return network


def reference_scores(network, prev2, prev1):
    """Return each class's score relative to the prior, given the classes of the previous two tokens."""
    num_classes = len(network.prior)
    values = network.values.astype(float)
    prediction = (
        values[num_classes + prev2] * values[-2]
        + values[num_classes + prev1] * values[-1]
    )
    return values[:num_classes, :-1] @ prediction[:-1] + values[:num_classes, -1]


def test_gradient_matches_finite_differences_of_contrastive_objective():
    network = random_network()
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 7, (2, 3, 3))
    weights = rng.random((2, 3))
    noise = rng.integers(0, 7, (2, 4))

    def objective(values):
        total = 0
        for group, row in np.ndindex(2, 3):
            prev2, prev1, target = trigrams[group, row]
            odds = (
                np.exp(reference_scores(replace(network, values=values), prev2, prev1))
                / 4
            )
            total += weights[group, row] * (
                -np.log1p(1 / odds[target]) - np.log1p(odds[noise[group]]).sum()
            )
        return total

    steps = 1e-6 * np.eye(network.values.size).reshape(-1, *network.values.shape)
    numerical_gradient = [
        (objective(network.values + step) - objective(network.values - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(trigrams, weights, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_probabilities_sum_to_one_in_every_context():
    prev2, prev1, target = np.meshgrid(
        np.arange(7), np.arange(7), np.arange(7), indexing="ij"
    )
    probabilities = np.exp(
        Softmax(random_network()).log_probabilities(prev2, prev1, target)
    )
    assert probabilities.sum(axis=2) == pytest.approx(np.ones((7, 7)))


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_unigram_stats(
            counts, texts[row.doc_id]
        )
    assert sum(
        row.base_score < row.score < 0 for row in actual if row.held_out
    ) > 0.9 * len(held_out_ids)


def test_edge_case_scores_match_reference_softmax_when_most_words_require_a_join(
    spark, without_broadcasts
):
    training_rows = [*edge_case_rows(), (70, "w" * 5000)]
    model = train_language_model(
        documents(spark, training_rows), word_classes=5, lexicon_bytes=400
    )
    assert 5 <= len(model.lexicon.words) < 30
    counts = Counter(
        token for _, text in training_rows for token in reference_tokenize(text)
    )
    assert (
        model.class_masses.sum()
        == counts.total() + len(counts) + lm_scoring.NUM_SUFFIX_CLASSES
    )

    def reference_text_score(text):
        tokens = [END, END, *reference_tokenize(text)]
        classes = model.lexicon.classes_of(pa.array(tokens)).tolist()
        total = 0
        for (prev2, prev1, target, token), occurrences in Counter(
            zip(classes, classes[1:], classes[2:], tokens[2:])
        ).items():
            weights = model.network.prior * np.exp(
                reference_scores(model.network, prev2, prev1)
            )
            within_class_prob = (counts[token] + 1) / model.class_masses[target]
            total += occurrences * math.log10(
                weights[target] / weights.sum() * within_class_prob
            )
        return pytest.approx(total, rel=1e-5)

    rows = [*training_rows, (71, "KA unseen unseen words ka"), (72, random_text(9, 50))]
    actual = score_texts(documents(spark, rows), model).drop("perplexity").collect()
    expected = [
        (doc_id, *reference_unigram_stats(counts, text), reference_text_score(text))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=lambda row: str(row[:2])) == sorted(
        expected, key=lambda row: str(row[:2])
    )


def test_parameter_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "TRIGRAMS_PER_TRAINER", 2000)
    rng = random.Random(0)

    def generate_text():
        return " ".join(
            f"open{(topic := rng.randrange(8))} any{rng.randrange(200)} close{topic}"
            for _ in range(40)
        )

    docs = documents(spark, [(i, generate_text()) for i in range(300)])
    model = train_language_model(docs, epochs=10)
    fluent = generate_text()
    mismatched = fluent.replace("close", "close_")
    for topic in range(8):
        mismatched = mismatched.replace(f"close_{topic}", f"close{(topic + 1) % 8}")
    shuffled = " ".join(rng.sample(fluent.split(), 120))
    scored = sorted(
        score_texts(
            documents(spark, list(enumerate([fluent, mismatched, shuffled]))), model
        ).collect()
    )
    assert scored[0].base_score == pytest.approx(scored[2].base_score)
    assert scored[0].score - 20 > scored[1].score > scored[2].score
    assert (
        train_language_model(docs.repartition(7), epochs=10).network.values
        == model.network.values
    ).all()


def test_model_distinguishes_every_context_class_two_tokens_back(spark):
    # Synthetic data: only the first word of each text predicts the third.
    topics = range(100)
    training_df = documents(spark, [(i, f"open{i} and close{i}") for i in topics] * 5)
    model = train_language_model(training_df)
    texts = pa.array(
        [
            f"open{topic} and close{close_topic}"
            for topic in topics
            for close_topic in (0, 1)
        ]
    )
    scores = lm_scoring._TextScorer(model.lexicon, model.class_masses, model.network)(
        texts
    ).field("class_score")
    score_diffs = np.diff(scores.to_numpy().reshape(-1, 2))
    assert len(np.unique(score_diffs.round(9))) == len(topics)


@pytest.mark.parametrize("batch_rows", [1, 4, 7, 30])
def test_rebatch_yields_all_rows_in_fixed_size_blocks(batch_rows):
    batches = pa.table({"n": range(22)}).to_batches(batch_rows)
    blocks = [block["n"].to_pylist() for block in lm_scoring._rebatch(iter(batches), 8)]
    assert blocks == [list(range(8)), list(range(8, 16)), list(range(16, 22))]


def test_epoch_trains_on_every_block():
    blocks = [
        (np.tile([prev2, 3, prev2 + 4], (20_000, 1)), np.ones(20_000))
        for prev2 in range(3)
    ]
    network = LogBilinear.untrained(np.full(7, 1 / 7), 8, 0)
    trained = network.after_epoch(iter(blocks), 60_000, np.random.default_rng(0))
    assert (trained.values != network.values)[7:14].any(axis=1).tolist() == 4 * [
        True
    ] + 3 * [False]


def test_untrained_model_returns_finite_scores_and_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    [row] = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []


def test_word_frequent_only_at_scoring_time_does_not_skew_join(
    spark, without_broadcasts, monkeypatch
):
    model = train_language_model(
        documents(spark, [(0, "a a a a rare")]), lexicon_bytes=20
    )
    assert model.lexicon.words.to_pylist() == ["a"]
    join_calls = spy_on_calls(monkeypatch, lm_scoring, "salted_join")
    scores = score_texts(
        documents(spark, [(i, f"a rare word{i}") for i in range(900)]), model
    )
    assert row_multiset(scores, "n_tokens", "n_known") == {(4, 3): 900}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_sizes = row_multiset(join_calls[0].result, spark_partition_id())
    # Both "rare" and the end token are joined for every text.
    assert partition_sizes.total() == 2 * 900 and max(partition_sizes.values()) < 900
