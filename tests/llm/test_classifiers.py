"""Tests for the quality and toxicity classifiers and their shared sampling and calibration."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from fundspark.llm import queries
from fundspark.llm.quality import (
    fit_linear_svm,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from fundspark.llm.toxicity import score_toxicity, train_toxicity_model
from fundspark.llm.training import (
    Examples,
    SampleLimit,
    calibrate,
    predict_out_of_fold,
    sample_examples,
)
from tests.llm.corpus import assert_extra_columns_preserved, make_documents, prose
from tests.support import assert_rows, executed_plan, read_raw, collect_rows


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def rude(seed):
    # The insults are made up for the test.
    return f"{prose(seed, 30, 300)} you grubnik {prose(seed + 1, 9, 300)} Snarkle!"


def junk(seed):
    return " ### ".join(prose(seed, 40, 300).upper().split())


def plain(seed):
    return prose(seed, 40, 300)


# Each entry holds the train and score functions, then the text generators for labels 0 and 1.
CLASSIFIERS = {
    "quality": (train_quality_model, score_quality, junk, plain),
    "toxicity": (train_toxicity_model, score_toxicity, plain, rude),
}


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.3, 0.99),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_held_out_accuracy_on_both_classes(
    spark, medium_dir, job, label, threshold, accuracy
):
    result = job(spark, medium_dir)
    rows = collect_rows(result)
    true_labels = {row["doc_id"]: row[label] for row in read_raw(medium_dir, "labels")}
    assert len(rows) == len(read_raw(medium_dir, "documents"))
    correct_by_class = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in true_labels:
            correct_by_class[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    assert min(map(np.mean, correct_by_class.values())) >= accuracy


def test_held_out_labels_are_excluded_from_training(spark):
    training_df = queries.get_training_labels(
        labels(spark, [(i, 1) for i in range(50)]), "label"
    )
    assert_rows(
        training_df, [(i, 1) for i in range(50) if zlib.crc32(str(i).encode()) % 5]
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows(spark, name):
    train, score, *generators = CLASSIFIERS[name]
    label_rows = [(i, i % 2) for i in range(200)]
    doc_rows = [(i, generators[label](i)) for i, label in label_rows]
    edge_case_docs = [
        (None, "no id"),
        (200, None),
        (201, ""),
        doc_rows[0],
        (202, "x"),
        (203, "y"),
    ]
    edge_case_labels = [
        (None, 1),
        (200, 0),
        (201, 0),
        label_rows[0],
        (202, None),
        (203, 7),
        (404, 1),
    ]
    model = train(
        make_documents(spark, doc_rows + edge_case_docs),
        labels(spark, label_rows + edge_case_labels),
    )

    long_text = " ".join(map(generators[1], range(1000, 3000)))
    test_texts = [
        generators[0](900),
        generators[1](901),
        generators[1](901),
        long_text,
        None,
        "",
        " \n",
        "😀\0",
    ]
    df = make_documents(spark, enumerate(test_texts))
    scored_df = score(df.withColumn(name, df.text), model)
    scores = dict(collect_rows(scored_df.select("doc_id", name)))
    assert scores[0] < 0.1 and scores[1] == scores[2] > 0.9 and scores[3] > 0.9
    assert scores[4] == scores[5] == scores[6] and all(
        0 <= p <= 1 for p in scores.values()
    )
    assert "Exchange" not in executed_plan(scored_df)
    assert_extra_columns_preserved(scored_df)
    assert score(make_documents(spark, []), model).isEmpty()


def test_detects_toxic_passage_at_end_of_document(spark):
    label_rows = [(i, i % 2) for i in range(200)]
    doc_rows = [
        (i, f"{prose(-i, 20 * i, 300)} {rude(i) * label}") for i, label in label_rows
    ]
    model = train_toxicity_model(
        make_documents(spark, doc_rows), labels(spark, label_rows)
    )
    clean_text = prose(1000, 5000, 300)
    clean_score, toxic_score = model.scores(
        [clean_text, f"{clean_text} {rude(1001)} {rude(1003)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_learns_insult_repeated_in_few_documents(spark):
    # The insults are made up for the test. Each appears in four documents, five times in each.
    def make_toxic_text(seed, insult_id):
        return plain(seed) + f" {insult_id}grub" * 5

    label_rows = [(i, int(i < 60)) for i in range(200)]
    doc_rows = [
        (i, make_toxic_text(i, i // 4) if label else plain(i))
        for i, label in label_rows
    ]
    model = train_toxicity_model(
        make_documents(spark, doc_rows), labels(spark, label_rows)
    )
    clean_score, toxic_score = model.scores([plain(900), make_toxic_text(901, 7)])
    assert clean_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_trains_on_null_and_blank_texts(spark, name):
    train, score, *_ = CLASSIFIERS[name]
    df = make_documents(spark, [(1, None), (2, " ")])
    model = train(df, labels(spark, [(1, 0), (2, 1)]))
    assert all(0 <= p <= 1 for (p,) in collect_rows(score(df, model).select(name)))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_empty_and_single_class_training_sets(spark, name):
    train, score, *_ = CLASSIFIERS[name]
    df = make_documents(spark, [(i, plain(i)) for i in range(20)])
    empty_model = train(make_documents(spark, []), labels(spark, []))
    assert set(collect_rows(score(df, empty_model).select(name))) == {(0.5,)}
    single_class_model = train(df, labels(spark, [(i, 1) for i in range(20)]))
    assert min(collect_rows(score(df, single_class_model).select(name))) > (0.8,)


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    df = make_documents(
        spark, [(i, "x" * (100 + i)) for i in range(60)] + [(60, "x" * 5000)]
    )
    labels_df = labels(spark, [(i, 1) for i in range(61)])

    def sample_lengths(docs_df, limit):
        examples = sample_examples(docs_df, labels_df, array(F.length("text")), limit)
        return [int(length) for (length,) in examples.features]

    assert len(sample_lengths(df, SampleLimit(rows=7))) == 7
    lengths = sample_lengths(df, SampleLimit(text_bytes=2000))
    assert 1800 < sum(lengths) <= 2000
    assert sample_lengths(df.repartition(5), SampleLimit(text_bytes=2000)) == lengths


def test_out_of_fold_predictions_have_no_training_leakage():
    examples = Examples([np.array([i]) for i in range(8)], np.zeros(8, int))
    predictions = predict_out_of_fold(
        examples,
        lambda train_examples: np.concatenate(train_examples.features),
        lambda train_ids, features: np.array(
            [(x[0], x[0] in train_ids) for x in features]
        ),
    )
    assert predictions.tolist() == [[i, 0] for i in range(8)]


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=(20_000, 1))
    targets = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * raw_scores[:, 0]))
    curve = calibrate(raw_scores, targets.astype(int))
    assert [*curve.slopes, curve.intercept] == pytest.approx([2, -1], abs=0.1)


def test_log_count_ratios_reflect_per_class_feature_counts():
    examples = Examples([np.array([0, 1]), np.array([1, 2])], np.array([1, 0]))
    assert log_count_ratios(examples, 4) == pytest.approx([np.log(2), 0, -np.log(2), 0])


def test_coordinate_descent_minimizes_hinge_loss():
    values = np.array([-2, -1, 0.5, -0.5, 1, 3])
    targets = np.array([0, 0, 0, 1, 1, 1])

    def loss(weight, bias):
        margin_violations = 1 - (2 * targets - 1) * (weight * values + bias)
        return (weight**2 + bias**2) / 2 + np.maximum(margin_violations, 0).sum()

    examples = Examples([np.array([0])] * 6, targets)
    (weight,), bias = fit_linear_svm(examples, list(values[:, None]), size=1, cost=1.0)
    grid = np.linspace(-2, 2, 81)
    assert loss(weight, bias) <= min(loss(w, b) for w in grid for b in grid) * 1.01
