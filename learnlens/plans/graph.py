"""Entity-graph jobs: edge lists, counts, degrees, walks and node vectors."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import graph as G
from learnlens.operators.skipgram import skip_gram
from learnlens.operators.walks import walk_nodes
from learnlens.session import file_marks, list_names, path_exists, work_path, write_once
from learnlens.sources.tables import Tables, table_format, table_path


def no_vector(dim: int = 32) -> Column:
    """What stands for a node that the graph does not hold: zeros."""
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def _base(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t, (t.training_unit_test_scores, t.evaluation_unit_test_scores, t.assignment_relationships,
               t.assignment_details)


def _written(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    path = work_path(spark, name, unique=True)
    if fmt == "csv":
        df.write.option("header", True).csv(path)
        return spark.read.option("header", True).schema(df.schema).csv(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def student_problem_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-problem edges, written as a header CSV folder for the embedding job."""
    t, b = _base(spark, data_dir)
    return _written(spark, G.student_problem_edges(*b, t.action_logs), "student_problem_edges", "csv")


def sequence_problem_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t, b = _base(spark, data_dir)
    return G.sequence_problem_edges(t.sequence_details, G.student_problem_edges(*b, t.action_logs))


def teacher_class_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.teacher_class_edges(*_base(spark, data_dir)[1])


def student_class_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.student_class_edges(*_base(spark, data_dir)[1])


def _entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t, b = _base(spark, data_dir)
    return G.entity_edge_list(*b, t.action_logs, t.sequence_details)


def entity_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole heterogeneous edge list, written as a header CSV folder."""
    return _written(spark, _entity_edges(spark, data_dir), "entity_edge_list", "csv")


def edge_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.edge_counts_by_kind(_entity_edges(spark, data_dir))


def _class_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _base(spark, data_dir)[1]
    return G.teacher_class_edges(*b).unionByName(G.student_class_edges(*b))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.node_degrees(_class_edges(spark, data_dir))


# What the graph is built from. Raise the version when the walks or vectors of the same tables change.
GRAPH_TABLES = ("training_unit_test_scores", "evaluation_unit_test_scores", "assignment_relationships",
                 "assignment_details", "action_logs", "sequence_details")
_STATE_VERSION = 6


def input_key(spark: SparkSession, kind: str, data_dir: str, tables: tuple[str, ...], **params) -> str:
    """A name for work on exactly these files: rewritten tables lead to another one."""
    files = [file_marks(spark, table_path(data_dir, n, table_format(spark, data_dir, n))) for n in tables]
    return hashlib.sha1(repr((_STATE_VERSION, kind, data_dir, files, sorted(params.items()))).encode()).hexdigest()[:16]


def _state_dir(spark: SparkSession, kind: str, data_dir: str, **params) -> str:
    """A folder for finished work on the graph's tables."""
    return work_path(spark, "walk_state", input_key(spark, kind, data_dir, GRAPH_TABLES, **params))


def random_walks(spark: SparkSession, data_dir: str, num_walks: int = 100, walk_length: int = 10,
                 seed: int = 0, state_dir: str | None = None) -> DataFrame:
    """Uniform walks over the teacher-class and student-class graph.

    Resumable: hop outputs go to ``state_dir`` (by default a folder fixed by
    the input folder and parameters), and a rerun continues after the last
    finished hop.
    """
    state = state_dir or _state_dir(spark, "class_graph", data_dir, n=num_walks, l=walk_length, s=seed)
    return G.random_walks(spark, _class_edges(spark, data_dir), state, num_walks, walk_length, seed)


def _train_entity_vectors(spark: SparkSession, data_dir: str, dim: int, num_walks: int = 100, walk_length: int = 10,
                          seed: int = 0) -> DataFrame:
    """Vectors learned from walks of node numbers; names come back at the end."""
    edges = _entity_edges(spark, data_dir).select("node_1", "node_2")
    state = _state_dir(spark, "entity_graph", data_dir, n=num_walks, l=walk_length, s=seed)
    # Every epoch reads the walks, so they are put together once.
    walks = write_once(G.random_walks(spark, edges, state, num_walks, walk_length, seed, named=False).select("walk"), "entity_walks")
    learned = skip_gram(walks, dim=dim)
    return learned.withColumnRenamed("node", "id").join(walk_nodes(spark, state), "id").select("node", "vector")


def entity_node_vectors(spark: SparkSession, data_dir: str, dim: int = 32, reuse: bool = True) -> DataFrame:
    """Node vectors of the whole entity graph.

    Trained once per input folder and size and kept in the shared folder:
    later jobs (vector datasets, text export) and reruns read that table
    instead of training again. ``reuse=False`` trains a fresh attempt.
    """
    folder = _state_dir(spark, "entity_vectors", data_dir, d=dim)
    done = _finished_attempt(spark, folder) if reuse else None
    if done is None:
        done = os.path.join(folder, f"attempt-{uuid.uuid4().hex}")
        _train_entity_vectors(spark, data_dir, dim).write.parquet(done)
    return spark.read.parquet(done)


def _finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """A completely written attempt folder under ``folder``, if any."""
    for name in sorted(list_names(spark, folder)):
        path = os.path.join(folder, name)
        if name.startswith("attempt-") and path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def node_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_node_vectors(spark, data_dir)


def node_vector_text_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save node vectors in the word-vector text format and load them back."""
    vecs = entity_node_vectors(spark, data_dir)
    path = work_path(spark, "node_vectors_text", unique=True)
    G.write_word_vectors(vecs, path)
    return G.read_word_vectors(spark, path)


def setting_two_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit-test row: problem vector followed by student vector, with split and score.

    Every row stays; a problem or student without a node vector gets zeros.
    """
    from learnlens.operators.features import train_eval_split
    t = Tables(spark, data_dir)
    vecs = entity_node_vectors(spark, data_dir)
    rows = train_eval_split(t.training_unit_test_scores, t.evaluation_unit_test_scores,
                            t.unit_test_scores)
    rows = rows.join(t.assignment_details.select("assignment_log_id", "student_id"), "assignment_log_id", "left")
    pv = vecs.select(F.col("node").alias("pnode"), F.col("vector").alias("pvec"))
    sv = vecs.select(F.col("node").alias("snode"), F.col("vector").alias("svec"))
    j = (rows.join(pv, F.concat(F.lit("prob_"), rows["problem_id"]) == pv["pnode"], "left")
         .join(sv, F.concat(F.lit("stu_"), rows["student_id"]) == sv["snode"], "left"))
    return j.select("id", "assignment_log_id", "problem_id", "split", "score",
                    F.concat(*[F.coalesce(v, no_vector()) for v in ("pvec", "svec")]).alias("features"))
