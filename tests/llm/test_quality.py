import zlib

import numpy as np
import pytest

from navlake.llm.quality import fit_quality_classifier
from navlake.llm.queries import fit_on_training_labels, quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return random_text(seed, 80).upper().replace(" ", "!!! ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = quality_scores(spark, large_dir).join(labels_df, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out]
    assert held_out[held_out.quality == 1].predicted.mean() > 0.98
    assert held_out[held_out.quality == 0].predicted.mean() < 0.1
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    flip_expr = (
        "IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = fit_on_training_labels(docs, sample_dir)
    flipped_model = fit_on_training_labels(docs.repartition(3), str(tmp_path))
    assert baseline_model.dictionaries == flipped_model.dictionaries
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_edge_case_rows_get_valid_scores(spark):
    rows = [(i, random_text(i, 80) if i % 2 else junk_text(i)) for i in range(80)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, random_text(200, 100_000)),
        rows[1],
        (None, junk_text(1)),
    ]
    labels = [(i, i % 2) for i in range(60)] + [
        (1, 1),
        (None, 1),
        (70, None),
        (100, 1),
        (999, 0),
    ]
    docs = documents(spark, rows)
    scored_df = fit_quality_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs)
    assert scored_df.columns == docs.columns
    scored_rows = scored_df.select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(scores)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[100] == scores[101] == 0
    assert [scores[i] >= 0.7 for i in range(60, 80)] == [False, True] * 10
    assert scores[None] < 0.3


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.9, 1)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, low, high):
    docs = documents(spark, [(i, random_text(i, 30)) for i in range(3)])
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(low <= row.score <= high for row in classifier.score(docs).collect())
    assert classifier.score(documents(spark, [])).collect() == []
