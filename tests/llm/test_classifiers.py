"""Tests for the quality and toxicity classifiers and their training data sampling."""

import random

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import gru, quality, toxicity
from offblock.llm.labelled import LabelledSample, fit_on_sample, score_documents
from offblock.operators.frames import create_local_df
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_documents,
    generate_text,
    words,
)

# Synthetic insult stems, and transformations that produce low-quality text.
INSULTS = ("grobnik", "zwarth")
TEXT_CORRUPTIONS = (
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
)


def quality_example(n: int) -> tuple[str, int]:
    text = generate_text(40 + n % 90, n)
    return (text, 1) if n % 4 else (TEXT_CORRUPTIONS[n % 3](text), 0)


def toxicity_example(n: int) -> tuple[str, int]:
    rng = random.Random(n)
    tokens = words(20 + n % 90, n)
    if n % 4 == 0:
        tokens[rng.randrange(len(tokens))] = rng.choice(INSULTS) + words(1, -n)[0]
    return " ".join(tokens), int(n % 4 == 0)


def make_sample(example, seeds) -> LabelledSample:
    texts, labels = zip(*map(example, seeds))
    return LabelledSample(pa.array(texts), np.array(labels, np.int8))


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit(make_sample(toxicity_example, range(400)))


def test_quality_model_is_accurate_with_sparse_weights():
    model = quality.fit(make_sample(quality_example, range(300)))
    held_out = make_sample(quality_example, range(300, 600))
    assert np.mean((model.score(held_out.texts) >= 0.7) == held_out.labels) >= 0.99
    assert 0 < np.count_nonzero(model.weights) < 2000


def test_single_ftrl_update_matches_closed_form():
    learner = quality.FtrlProximal(
        3, quality.QualitySettings(alpha=0.5, beta=1, l1=0.2, l2=1)
    )
    learner.learn(np.array([0, 1]), np.array([2.0, 0.2]), 1)
    # The gradients are -1 and -0.1; only the first exceeds the L1 penalty in magnitude.
    assert learner.weights() == pytest.approx([(1 - 0.2) / ((1 + 1) / 0.5 + 1), 0, 0])


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = gru.init_parameters(3, 2, rng)
    params = {
        name: rng.normal(size=values.shape) for name, values in initial_params.items()
    }
    sequences = rng.normal(size=(5, 3, 4))
    weights = rng.normal(size=4)
    gradients, d_sequences = gru.backward(
        params, gru.forward(params, sequences, True), weights
    )
    for values, gradient in [
        (sequences, d_sequences),
        *zip(params.values(), gradients.values()),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(params, sequences).logits @ weights
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(params, sequences).logits @ weights - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_toxicity_model_generalizes_to_unseen_inflections(toxicity_model):
    held_out = make_sample(toxicity_example, range(400, 800))
    assert (
        np.mean((toxicity_model.score(held_out.texts) >= 0.7) == held_out.labels)
        >= 0.98
    )


def test_detects_single_insult_anywhere_in_long_text(toxicity_model):
    clean_words = words(5003, "long")
    positions = [*range(0, 60, 7), 2500, 5002, 5003]
    texts = [
        " ".join([*clean_words[:i], "GROBNIKS!", *clean_words[i:]]) for i in positions
    ]
    scores = toxicity_model.score(pa.array([" ".join(clean_words), "", *texts]))
    assert max(scores[:2]) < 0.3 and min(scores[2:]) >= 0.7


@pytest.mark.parametrize(
    "example, train",
    [
        (quality_example, quality.train_quality_model),
        (toxicity_example, toxicity.train_toxicity_model),
    ],
)
def test_document_score_depends_only_on_its_text(spark, example, train):
    rows = [(n, example(n)[0]) for n in range(400)] + make_edge_case_documents()
    label_rows = [(n, example(n)[1]) for n in range(300)] + [(None, 1), (9001, None)]
    docs_df = make_corpus_df(spark, rows)
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, mark int")
    model = train(docs_df, labels_df, "mark")
    scored_rows = score_documents(docs_df, model, 0.7).collect()
    expected_scores = [model.score(pa.array([text or ""]))[0] for _, text in rows]
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows] == pytest.approx(
        expected_scores, abs=1e-5
    )
    assert (
        sum(row.predicted == example(row.doc_id)[1] for row in scored_rows[300:400])
        >= 97
    )

    untrained_model = train(make_corpus_df(spark, []), labels_df.limit(0), "mark")
    assert {
        row.score for row in score_documents(docs_df, untrained_model).collect()
    } == {0.5}
    assert score_documents(make_corpus_df(spark, []), model).collect() == []


def test_sample_is_bounded_balanced_and_excludes_conflicting_labels(spark):
    rows = [(n, "ten bytes.") for n in range(100)] + [
        (100, "too long " * 100),
        (101, "doubtful"),
    ]
    label_rows = [(n, int(n < 4)) for n in range(100)] + [
        (0, 1),
        (100, 1),
        (101, 0),
        (101, 1),
        (102, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, mark int")
    docs_df = make_corpus_df(spark, rows * 2)
    limits = {"max_rows": 40, "max_bytes": 150}
    sample = LabelledSample(
        **fit_on_sample(lambda x: x, docs_df, labels_df, "mark", **limits)
    )
    assert sample.texts.to_pylist() == ["ten bytes."] * 15
    assert sample.labels.sum() == 4 and sample.prior_shift < -1
