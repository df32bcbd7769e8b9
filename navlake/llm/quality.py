"""A quality classifier made of two zstandard dictionaries.

One dictionary is built from good text and one from bad, and a text compresses better with the one
that it resembles. The difference of the two sizes per byte of text is turned into a probability by
logistic calibration on other labelled rows. The same difference means more in a long text than in
a short one, and little in one that compresses well with any dictionary, so the calibration also
sees the length and the compression ratio.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, when, xxhash64

from navlake.llm.frames import save, select_text_bytes
from navlake.llm.tasks import map_rows

_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9
_N_FEATURES = 3
_RIDGE_PENALTY = 0.01
# A dictionary holds at most this share of the rarer class's text, so it has to generalise.
_DICTIONARY_SHARE = 1 / 24
_DICTIONARY_BYTES = (1 << 10, 1 << 14)


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """Per text: size difference, compression ratio and log length, each of order one."""
        good, bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        )
        sizes = [
            (len(text), len(good.compress(text)), len(bad.compress(text)))
            for text in texts
        ]
        plain, as_good, as_bad = np.array(sizes, float).reshape(-1, 3).T
        plain += _FRAME_BYTES
        difference = (as_bad - as_good) / plain
        return np.column_stack(
            [10 * difference, 3 * as_good / plain, np.log(plain) / 3 - 2]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model of at most 32 KiB. Features are held to the range seen in calibration."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray
    centre: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Set `score`, the chance from 0 to 1 that a row's whole `text` is good.

        Nothing but the text counts, so equal texts score alike. A null or empty text scores 0.
        There is no shuffle. Other columns stay, and one named `score` is replaced.
        """

        @arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.features(text.as_py() for text in texts)
            inputs = _with_intercept(
                (features - self.centre).clip(self.lowest, self.highest)
            )
            return pa.array(_logistic(inputs @ self.weights))

        # Marked as not deterministic only so that a filter on it is not computed a second time.
        scored = chance.asNondeterministic()(expr("CAST(coalesce(text, '') AS BINARY)"))
        return docs.withColumn("score", when(col("text") != "", scored).otherwise(0.0))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_example_bytes: int = 1 << 13,
) -> QualityClassifier:
    """Fit on `labels` (`doc_id`, `quality` 0 or 1), of which up to `max_examples` a class are used.

    They are picked by a hash of the id, so a second fit gives the same model. Half of them
    calibrate, weighted to the true class shares. Of the other half, the texts of at most
    `max_example_bytes` are gathered to build the dictionaries: 24 MB at most by default. Null
    labels, null ids and empty texts teach nothing, and a repeated label counts once. With one class
    all texts score near that class; with no labels they score 0.5.
    """
    examples = save(
        select_text_bytes(docs)
        .filter("length(text) > 0")
        .join(broadcast(_sample_labels(labels, max_examples)), "doc_id")
        .groupBy("doc_id", "quality", "weight", "calibrates")
        .agg(F.min("text").alias("text"))
    )
    teaching = examples.filter(
        f"NOT calibrates AND length(text) <= {max_example_bytes}"
    )
    rows = sorted(teaching.select(xxhash64("doc_id"), "quality", "text").collect())
    bad, good = (
        [bytes(row.text) for row in rows if row.quality == label] for label in (0, 1)
    )
    rarer_bytes = min(sum(map(len, good)), sum(map(len, bad)))
    size = int(np.clip(rarer_bytes * _DICTIONARY_SHARE, *_DICTIONARY_BYTES))
    dictionaries = CompressionDictionaries(
        _train_dictionary(good, size), _train_dictionary(bad, size)
    )

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for quality, weight, text in rows:
            yield ([quality, weight, *dictionaries.features([text])[0]],)

    calibrating = examples.filter("calibrates").select("quality", "weight", "text")
    measured = sorted(
        map_rows(calibrating, measure, "measures array<double>").collect()
    )
    table = np.array([row.measures for row in measured]).reshape(-1, 2 + _N_FEATURES)
    centre = table[:, 2:].sum(axis=0) / max(len(table), 1)
    features = table[:, 2:] - centre
    weights = _calibrate(_with_intercept(features), table[:, 0], table[:, 1])
    limits = features.min(axis=0, initial=0), features.max(axis=0, initial=0)
    return QualityClassifier(dictionaries, weights, centre, *limits)


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    usable = save(
        labels.selectExpr("doc_id", "CAST(quality AS INT) AS quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
    counts = dict(usable.groupBy("quality").count().collect())
    sampled = sum(min(count, max_examples) for count in counts.values())
    rows = []
    for quality, count in counts.items():
        ids = usable.filter(col("quality") == quality).orderBy(xxhash64("doc_id"))
        picked = ids.limit(max_examples).collect()
        weight = (count / sum(counts.values())) / (len(picked) / sampled)
        rows += [
            (row.doc_id, quality, weight, at % 2 == 0) for at, row in enumerate(picked)
        ]
    schema = "doc_id bigint, quality int, weight double, calibrates boolean"
    return labels.sparkSession.createDataFrame(rows, schema)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself if there is too little to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def _calibrate(
    inputs: np.ndarray, labels: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Ridge logistic regression by Newton's method, with steps kept short enough to be safe."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(200):
        chances = _logistic(inputs @ weights)
        slope = inputs.T @ (shares * (chances - labels)) + _RIDGE_PENALTY * weights
        curvature = (inputs.T * shares * chances * (1 - chances)) @ inputs
        step = np.linalg.solve(curvature + _RIDGE_PENALTY * np.eye(len(weights)), slope)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
