import hashlib
from collections import Counter

import pytest

from corpus_pipeline import COLUMNS, STAGES
from navlake.llm.stages import run_stages
from tests.llm import test_line_dedup, test_minhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, sample_rows


def id_text_pairs(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    stage_inputs = []

    def capture_input(stage):
        def run(spark, docs, data_dir):
            assert docs.columns == COLUMNS
            stage_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return run

    encoded = run_stages(
        spark, sample_dir, [(name, capture_input(f)) for name, f in STAGES]
    ).collect()
    _, quality_filtered, line_deduped, doc_deduped, mixed = stage_inputs
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").toPandas()
    retention_rates = (
        labels.doc_id.isin([row.doc_id for row in quality_filtered])
        .groupby(labels.quality)
        .mean()
    )
    assert retention_rates[0] < 0.2 and retention_rates[1] > 0.97
    expected_texts = test_line_dedup.brute_force(id_text_pairs(quality_filtered))
    assert dict(id_text_pairs(line_deduped)) == {
        i: text for i, text in expected_texts.items() if text
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    clusters = test_minhash.brute_force(id_text_pairs(line_deduped), 5, 80)
    assert sorted(row.doc_id for row in doc_deduped) == sorted(
        i for i, *_, is_root in clusters if is_root
    )
    assert set(mixed) < set(doc_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = sample_rows(sample_dir)[:120]
    text = max((text for _, text in rows), key=len)
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, apply_random_edits(text, 0, 1), text * 20], 5000),
        rows[0],
        (None, text),
    ]

    def make_input_df(rows):
        docs = documents(
            spark, [(*row, [None, "web"][i % 2]) for i, row in enumerate(rows)]
        )
        return docs.selectExpr(
            "*", "CAST(NULL AS STRING) lang", "CAST(NULL AS BIGINT) n_chars"
        )

    result_df = stage(spark, make_input_df(rows), sample_dir)
    assert name == STAGES[-1][0] or result_df.columns == COLUMNS
    assert len({row.doc_id for row in result_df.collect()}) > 40
    assert stage(spark, make_input_df([]), sample_dir).collect() == []
