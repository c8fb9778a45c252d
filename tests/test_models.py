"""Metrics against brute force, scaling statistics, and the model job's quality."""

import os
import random

import pytest
from pyspark.sql import functions as F

from learnlens.operators import features as FE
from learnlens.session import work_path


def test_standardize_uses_training_population_std(spark):
    df = spark.createDataFrame([("train", 1.0, 5.0), ("train", 3.0, 5.0), ("eval", 5.0, 7.0)],
                               "split string, x double, c double")
    out = FE.standardize(df, ["x", "c"], df.where(F.col("split") == "train")).orderBy("x").collect()
    assert [r.x for r in out] == [-1.0, 1.0, 3.0]
    assert [r.c for r in out] == [0.0, 0.0, 2.0]


def test_description_pca_equals_row_level_pca(spark, data_root):
    import numpy as np
    from pyspark.ml.functions import vector_to_array
    from learnlens.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    k = 8
    z = {r.problem_id: r.description_pca for r in FE.description_vector_pca(
        t.problem_details, t.training_unit_test_scores, t.evaluation_unit_test_scores, k=k, num_features=64)
        .collect()}
    vec = {r.problem_id: r.v for r in FE.description_text_vectors(t.problem_details, 64)
           .select("problem_id", vector_to_array("text_vector").alias("v")).collect()}
    rows = [r.problem_id for r in t.training_unit_test_scores.select("problem_id")
            .unionByName(t.evaluation_unit_test_scores.select("problem_id")).collect() if r.problem_id in vec]
    x = np.array([vec[p] for p in rows])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(rows))
    top = np.argsort(vals)[::-1][:k]
    want = xc @ vecs[:, top] / np.sqrt(vals[top])
    got = np.array([z[p] for p in rows])
    assert np.allclose(got.mean(axis=0), 0, atol=1e-8)
    assert np.allclose(got.std(axis=0), 1, atol=1e-6)
    for c in range(k):
        assert np.allclose(np.abs(got[:, c]), np.abs(want[:, c]), atol=1e-6)
