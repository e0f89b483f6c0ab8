import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import discriminant, queries
from paylens.sources.tables import create_local_dataframe
from tests.llm.corpora import edge_case_texts, random_text, table, with_clashing_columns


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_scores_match_regularized_discriminant_formula(spark):
    rng = np.random.default_rng(0)
    label = (rng.random(300) < 0.7).astype(int)
    shape = (300, len(discriminant.FEATURES))
    features = rng.normal(0.3 * label[:, None], 1 + 0.2 * label[:, None], shape)
    features_by_class = [features[label == value] for value in (0, 1)]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class) / 300
    )

    def weighted_density(rows):
        blended_cov = 0.8 * np.cov(rows.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0))
        centred = features - rows.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    schema = "doc_id bigint, features array<double>"
    features_df = create_local_dataframe(spark, enumerate(features.tolist()), schema)
    labels_df = create_labels_df(spark, enumerate(label.tolist()))
    model = discriminant.fit(features_df, labels_df, pooling=0.2, ridge=0.1)
    predictions = discriminant.classify(features_df, model).orderBy("doc_id").collect()
    neg_density, pos_density = map(weighted_density, features_by_class)
    assert [row.score for row in predictions] == pytest.approx(
        pos_density / (neg_density + pos_density)
    )


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = queries.read(spark, folder, "labels")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.75), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > min_recall


def test_held_out_labels_do_not_affect_scores(spark, data_dir, data_folder):
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("quality")
    )
    modified_dir = data_folder(
        documents=docs.withColumns(
            {"lang": F.lit(None).cast("string"), "source": F.lit("x")}
        ),
        labels=labels.withColumn("quality", flipped.otherwise(F.col("quality"))),
    )
    original_scores, modified_scores = (
        [row.score for row in sorted(queries.quality_scores(spark, folder).collect())]
        for folder in (data_dir, modified_dir)
    )
    assert modified_scores == pytest.approx(original_scores)


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 0.5),
        (
            [(50, 1), (50, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 0), (999, 0)],
            0.75,
        ),
        ([(50, 1), (-3, 0)], None),
    ],
)
def test_handles_edge_case_texts_and_labels(spark, labels, constant):
    rows = [
        *edge_case_texts(),
        (None, "no id"),
        (50, random_text(0)),
        (50, random_text(0)),
    ]
    features_df = discriminant.with_features(with_clashing_columns(table(spark, rows)))
    model = discriminant.fit(features_df, create_labels_df(spark, labels))
    scores = [row.score for row in discriminant.classify(features_df, model).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    if constant is None:
        assert scores[0] == scores[2] < 0.5 < scores[-1]
    else:
        assert scores == pytest.approx([constant] * len(rows))


def test_empty_corpus_produces_no_scores(spark, data_folder):
    folder = data_folder(documents=table(spark, []), labels=create_labels_df(spark, []))
    assert queries.quality_scores(spark, folder).collect() == []
