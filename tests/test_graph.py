"""Walk, degree and vector-file properties on a made-up graph."""

import os
import shutil
import tempfile
from collections import Counter

import pandas as pd


def _edges(spark):
    # A hub class with many students, a second class and two teachers (made up).
    e = [(f"stu_{i}", "cl_hub") for i in range(30)] + [("stu_0", "cl_b"), ("stu_1", "cl_b"),
                                                       ("te_1", "cl_hub"), ("te_1", "cl_b"), ("te_2", "cl_b")]
    return spark.createDataFrame(e, "node_1 string, node_2 string")


def test_state_follows_rewritten_tables(spark, data_root, tmp_path):
    from learnlens.plans import graph
    folder = tmp_path / "data"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    before = graph._state_dir(spark, "walks", str(folder))
    assert before == graph._state_dir(spark, "walks", str(folder))
    path = folder / "assignment_details.parquet"
    rows = pd.read_parquet(path).head(50)
    os.chmod(path, 0o644)
    rows.to_parquet(path)
    assert before != graph._state_dir(spark, "walks", str(folder))
