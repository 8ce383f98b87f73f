import random

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.toxicity import SmoothingConfig, fit_toxicity_model, score_toxicity
from tests.llm.corpus import TEXT_SCHEMA, prose
from tests.support import frame, read_records, rows, get_sample_tables_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults: three unigrams and one bigram whose words are non-toxic on their own.
INSULTS = ["grubnik", "Snarfle!", "zlobřič", "w20 w30"]


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        parts = [prose(rng, rng.randint(10, 30)) for _ in range(3)]
        is_toxic = doc_id % 6 == 0
        yield doc_id, (
            f" {rng.choice(INSULTS)} ".join(parts) if is_toxic else " ".join(parts)
        ), int(is_toxic)


def fit(spark, records, **fit_kwargs):
    train_df = frame(spark, f"{TEXT_SCHEMA}, toxic int", records)
    return fit_toxicity_model(train_df, train_df, **fit_kwargs)


def scores(spark, model, texts):
    scored_df = score_toxicity(frame(spark, TEXT_SCHEMA, enumerate(texts)), model)
    return [score for _, score in sorted(rows(scored_df, "doc_id", "score"))]


@pytest.fixture(scope="module")
def model(session):
    return fit(session, generate_labelled_texts(0, 900))


def test_classifies_unseen_toxic_and_clean_texts(spark, model):
    test_df = frame(spark, f"{TEXT_SCHEMA}, toxic int", generate_labelled_texts(1, 600))
    assert score_toxicity(test_df, model).filter("predicted <> toxic").count() <= 3


def test_score_depends_on_word_order(spark, model):
    toxic_score, clean_score = scores(spark, model, ["w1 w20 w30 w2", "w1 w30 w20 w2"])
    assert clean_score < 0.3 < toxic_score


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    bigram_mass = np.zeros_like(model.backoff)
    np.add.at(
        bigram_mass,
        np.searchsorted(model.words, model.pairs >> 32 & 0xFFFFFFFF),
        model.pair_probability[:-1],
    )
    assert len(model.pairs) and np.allclose(
        bigram_mass + model.backoff * model.word_probability.sum(axis=0), 1
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    clean_text = prose(random.Random(2), 200_000)
    texts = [None, "", "?!", clean_text, clean_text + " grubnik" * 20_000]
    null_score, empty_score, punctuation_score, long_clean_score, long_toxic_score = (
        scores(spark, model, texts)
    )
    assert (
        null_score == empty_score == punctuation_score
        and 0 <= null_score < 0.3
        and long_clean_score < 0.3 < long_toxic_score <= 1
    )


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    near_duplicates = [
        (1000 + n, f"rare1 rare2 rare3 grubnik w{n}", 1) for n in range(200)
    ]
    assert (
        scores(
            spark,
            fit(spark, [*generate_labelled_texts(0, 600), *near_duplicates]),
            ["rare1 rare2 rare3"],
        )[0]
        < 0.3
    )


def test_clean_boilerplate_does_not_mask_insult(spark):
    boilerplate = "stock1 stock2 stock3 stock4"
    clean_records = [(1000 + n, f"typo{n} {boilerplate}", 0) for n in range(600)]
    toxic_records = [(2000 + n, f"{boilerplate} w{n} grubnik", 1) for n in range(100)]
    model = fit(
        spark, [*generate_labelled_texts(0, 600), *clean_records, *toxic_records]
    )
    assert scores(spark, model, [f"{boilerplate} {boilerplate} w1 snarfle w2"])[0] > 0.3


def test_inflection_seen_once_is_flagged_if_stem_is_known(spark):
    model = fit(
        spark, [*generate_labelled_texts(0, 600), (1000, "w1 grubnikové w2 chance", 1)]
    )
    inflected_score, unrelated_score = scores(
        spark, model, ["w3 grubnikové w4", "w3 chance w4"]
    )
    assert unrelated_score < 0.3 < inflected_score


def test_learns_small_vocabulary_from_few_examples(spark):
    examples = [
        ("you grubnik", 1),
        ("what a grubnik", 1),
        ("you are kind", 0),
        ("what a day", 0),
    ]
    model = fit(
        spark, [(doc_id, *example) for doc_id, example in enumerate(examples * 3)]
    )
    toxic_score, clean_score = scores(spark, model, ["that grubnik", "kind day"])
    assert clean_score < 0.3 < toxic_score


def test_model_size_is_bounded(spark):
    small_model = fit(
        spark,
        generate_labelled_texts(0, 900),
        max_training_rows=500,
        smoothing=SmoothingConfig(max_expressions=1),
    )
    assert len(small_model.pairs) == 1 and len(small_model.words) <= 3


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0),
        ([(1, None), (None, 1), (2, 0), (9, 1)], 0),
        ([(1, 0), (1, 1), (2, 7)], 1),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = frame(
        spark,
        f"{TEXT_SCHEMA}, score string, id int",
        [(1, "a"), (1, "a"), (2, None), (None, "b")],
    )
    constant_model = fit_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, labels))
    assert (
        rows(score_toxicity(docs_df, constant_model), "score", "predicted")
        == [(score, score)] * 4
    )
    assert rows(score_toxicity(docs_df.limit(0), constant_model)) == []


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    labelled_df = frame(
        spark, f"{TEXT_SCHEMA}, toxic int", generate_labelled_texts(0, 300)
    ).withColumn("held_out", queries.is_held_out())
    results = []
    for name, label_expr in {
        "true": "toxic",
        "flipped": "if(held_out, 1 - toxic, toxic) AS toxic",
    }.items():
        labelled_df.select("doc_id", "text").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labelled_df.selectExpr("doc_id", label_expr).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(
            dict(
                rows(
                    queries.toxicity_scores(spark, f"{tmp_path}/{name}"),
                    "doc_id",
                    "score",
                )
            )
        )
    assert results[0] == pytest.approx(results[1])


def test_held_out_accuracy_on_sample_tables(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_records(get_sample_tables_dir("sf0.1"), "labels")
    }
    held_out = rows(
        queries.toxicity_scores(spark, get_sample_tables_dir("sf0.1")).filter(
            "held_out"
        ),
        "doc_id",
        "predicted",
    )
    predictions_by_label = {
        label: [
            predicted for doc_id, predicted in held_out if labels.get(doc_id) == label
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) >= 0.9
        and np.mean(predictions_by_label[0]) <= 0.01
    )
