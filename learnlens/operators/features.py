"""Wide feature table of unit-test problems ("setting one").

Blocks, each keyed and joined (never aligned by position):
  action block      per-test action/tutoring counts and setting modes
  assignment block  the test's sequence and share of unfinished practice
  sequence block    one-hot vectors of the sequence's four folder levels
  problem block     one-hots of type, position and code parts, the 32 parsed
                    text-vector values, 32 standardised principal components
                    of the description text vector, multipart frequency
The places of one-hot vectors come from the dimension tables (bounded by the
number of problems / sequences, not by the data volume); the columns of the
table are always the same.
"""

from __future__ import annotations

import numpy as np

from pyspark.ml import Pipeline
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.functions import exprs as X
from learnlens.operators import actions as A
from learnlens.operators import descriptive as D
from learnlens.session import work_path

ID_COLS = ("unit_test_assignment_log_id", "problem_id", "student_id", "teacher_id", "class_id",
           "sequence_id", "id", "split", "score")
FOLDER_LEVELS = tuple(f"sequence_folder_path_level_{i}" for i in range(1, 5))
PROBLEM_CATEGORIES = ("problem_type", "problem_multipart_position", *[f"skill_code{i}" for i in range(1, 5)])
ONEHOT = "_onehot"


def score_rows_with_split(train: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Training and evaluation rows stacked, each marked with its split."""
    t = train.select(F.lit(None).cast("bigint").alias("id"), "assignment_log_id", "problem_id",
                     F.col("score").cast("int"), F.lit("train").alias("split"))
    e = evaluation.select(F.col("id").cast("bigint"), "assignment_log_id", "problem_id",
                          F.lit(None).cast("int").alias("score"), F.lit("eval").alias("split"))
    return t.unionByName(e)


def train_eval_split(train: DataFrame, evaluation: DataFrame, scores: DataFrame) -> DataFrame:
    """Training rows, plus evaluation rows given their true score (one row per match)."""
    t = train.select(F.lit(None).cast("bigint").alias("id"), "assignment_log_id", "problem_id",
                     F.col("score").cast("int"), F.lit("train").alias("split"))
    e = (evaluation.select(F.col("id").cast("bigint"), "assignment_log_id", "problem_id")
         .join(scores.select("assignment_log_id", "problem_id", "score"),
               ["assignment_log_id", "problem_id"])
         .select("id", "assignment_log_id", "problem_id", F.col("score").cast("int"),
                 F.lit("eval").alias("split")))
    return t.unionByName(e)


def sequence_levels(train: DataFrame, evaluation: DataFrame, assignments: DataFrame,
                    sequences: DataFrame) -> DataFrame:
    """Per scored unit test: its sequence and the sequence's four folder levels."""
    tests = (train.select("assignment_log_id").unionByName(evaluation.select("assignment_log_id"))
             .distinct())
    seq = assignments.select("assignment_log_id", "sequence_id")
    return (tests.join(seq, "assignment_log_id", "left")
            .join(sequences.select("sequence_id", *FOLDER_LEVELS), "sequence_id", "left")
            .select(F.col("assignment_log_id").alias("unit_test_assignment_log_id"), "sequence_id", *FOLDER_LEVELS))


def problem_categories(problems: DataFrame, *others) -> DataFrame:
    """Per problem row: its type, multipart position and the first four parts of its skill code, then ``others``."""
    return problems.select("problem_id", "problem_type", "problem_multipart_position",
                           *[X.code_part("problem_skill_code", i).alias(f"skill_code{i}") for i in range(1, 5)],
                           *others)


def onehot(df: DataFrame, dimension: DataFrame, columns) -> DataFrame:
    """Replace each text column by one sparse 0/1 vector, ``<column>_onehot``.

    A vector has one place per value of the column in ``dimension``, in
    alphabetical order, so the number of columns never changes. A missing or
    unknown value gives all zeros.
    """
    places, hot = [f"_{c}" for c in columns], [c + ONEHOT for c in columns]
    index = StringIndexer(inputCols=list(columns), outputCols=places, handleInvalid="keep",
                          stringOrderType="alphabetAsc")
    # The last place stands for unknown values; the encoder leaves it out.
    model = Pipeline(stages=[index, OneHotEncoder(inputCols=places, outputCols=hot)]).fit(dimension)
    return model.transform(df).drop(*columns, *places)


def encode_categories(rows: DataFrame, sequences: DataFrame, problems: DataFrame) -> DataFrame:
    """One-hot vectors in place of the text columns of ``feature_rows``."""
    return onehot(onehot(rows, sequences, FOLDER_LEVELS), problem_categories(problems), PROBLEM_CATEGORIES)


def sequence_onehot(train: DataFrame, evaluation: DataFrame, assignments: DataFrame,
                    sequences: DataFrame) -> DataFrame:
    """Per scored unit test: its sequence and one one-hot vector per folder level."""
    return onehot(sequence_levels(train, evaluation, assignments, sequences), sequences, FOLDER_LEVELS)


def description_text_vectors(problems: DataFrame, num_features: int = 256) -> DataFrame:
    """TF-IDF vector of each cleaned skill description (hashed terms, IDF over problems)."""
    clean = D.clean_skill_descriptions(problems)
    words = RegexTokenizer(inputCol="clean_description", outputCol="words", pattern=r"\s+",
                           minTokenLength=1).transform(clean)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(words)
    model = IDF(inputCol="tf", outputCol="text_vector").fit(tf)
    return model.transform(tf).select("problem_id", "clean_description", "text_vector")


def description_vector_pca(problems: DataFrame, train: DataFrame, evaluation: DataFrame,
                           k: int = 32, num_features: int = 256) -> DataFrame:
    """The first ``k`` centred principal components of the description vectors, standardised.

    As in a fit on the score-row-level table, each problem row weighs by its
    problem's number of score rows (training + evaluation). The text
    vectors are computed once and written as one row per problem row: a row
    id, the weight and the non-zero (index, value) entries. From that table
    one aggregate gives the total weight, the weighted mean and the d x d
    second-moment matrix (d = hashed vector size, fixed, independent of the
    data volume; each row adds the products of its own non-zero entries, at
    most d * d); only that small matrix reaches the driver and is
    decomposed there. Projection joins the entries with the d loading rows
    and sums per row id. A component's weighted variance is its eigenvalue,
    so standardising divides by its square root. Signs are fixed so each
    component's largest loading is positive.
    """
    spark = problems.sparkSession
    vec = description_text_vectors(problems, num_features)
    counts = (train.select("problem_id").unionByName(evaluation.select("problem_id"))
              .groupBy("problem_id").agg(F.count(F.lit(1)).alias("n")))
    arr = vector_to_array("text_vector")
    nz = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.lit(num_features - 1)).alias("i"), arr.alias("x")),
                  lambda e: e["x"] != 0)
    path = work_path(spark, "description_vectors", unique=True)
    (vec.join(counts, "problem_id", "left")
     .select(F.monotonically_increasing_id().alias("rid"), "problem_id",
             F.coalesce(F.col("n"), F.lit(0)).alias("n"), nz.alias("nz"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    entries = rows.select("rid", "n", F.explode("nz").alias("e")).select(
        "rid", "n", F.col("e.i").alias("i"), F.col("e.x").alias("x"))
    # (-1, -1): total weight; (i, -1): weighted sums; (i, j): weighted products.
    total_part = rows.select(F.lit(-1).alias("i"), F.lit(-1).alias("j"), F.col("n").cast("double").alias("s"))
    mean_part = entries.select("i", F.lit(-1).alias("j"), (F.col("n") * F.col("x")).alias("s"))
    second_part = (rows.where(F.col("n") > 0)
                   .select("n", "nz", F.explode("nz").alias("a"))
                   .select("n", "a", F.explode("nz").alias("b"))
                   .select(F.col("a.i").alias("i"), F.col("b.i").alias("j"),
                           (F.col("n") * F.col("a.x") * F.col("b.x")).alias("s")))
    stats = (total_part.unionByName(mean_part).unionByName(second_part)
             .groupBy("i", "j").agg(F.sum("s").alias("s")).collect())
    total = next((r.s for r in stats if r.i == -1), None) or 0
    if total == 0:
        return rows.select("problem_id", F.array_repeat(F.lit(0.0), k).alias("description_pca"))
    mean = np.zeros(num_features)
    second = np.zeros((num_features, num_features))
    for r in stats:
        if r.i >= 0 and r.j == -1:
            mean[r.i] = r.s / total
        elif r.i >= 0:
            second[r.i, r.j] = r.s / total
    cov = second - np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for c in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    kk = vecs.shape[1]
    shift = [float(mean @ vecs[:, c]) for c in range(kk)]
    scale = [float(np.sqrt(v)) if v > 1e-12 else 1.0 for v in vals]
    # d loading rows of k values: bounded by the vector size and k, never by the data.
    loadings = spark.createDataFrame([(int(i), [float(x) for x in vecs[i]]) for i in range(num_features)],
                                     "i int, w array<double>")
    proj = (entries.join(F.broadcast(loadings), "i").groupBy("rid")
            .agg(*[F.sum(F.col("x") * F.col("w")[c]).alias(f"s{c}") for c in range(kk)]))
    z = F.array(*[(F.coalesce(F.col(f"s{c}"), F.lit(0.0)) - F.lit(shift[c])) / F.lit(scale[c])
                  for c in range(kk)])
    return rows.select("rid", "problem_id").join(proj, "rid", "left").select(
        "problem_id", z.alias("description_pca"))


def problem_values(problems: DataFrame, train: DataFrame, evaluation: DataFrame) -> DataFrame:
    """One row per problem: categories as text, text-vector values, description components, frequency."""
    vec = X.parse_vector("problem_text_bert_pca")
    text = [vec[i].alias(f"problem_text_bert_pca_{i}") for i in range(32)]
    return (problem_categories(problems, "problem_multipart_id", *text)
            .join(description_vector_pca(problems, train, evaluation), "problem_id", "left")
            .join(D.multipart_frequency(train, evaluation, problems), "problem_multipart_id", "left")
            .select("problem_id", *PROBLEM_CATEGORIES,
                    *[f"problem_text_bert_pca_{i}" for i in range(32)],
                    *[F.col("description_pca")[i].alias(f"problem_skill_description{i}") for i in range(32)],
                    F.col("frequency").alias("multipart_id_frequency")))


def problem_features(problems: DataFrame, train: DataFrame, evaluation: DataFrame) -> DataFrame:
    """``problem_values`` with one-hot vectors in place of the categories."""
    return onehot(problem_values(problems, train, evaluation), problem_categories(problems), PROBLEM_CATEGORIES)


def setting_one_features(train, evaluation, scores, rels, logs, assignments, sequences, problems,
                         require_logs: bool = True, fill: float = -1.0) -> DataFrame:
    """The wide feature table with ids, ``split`` and the true score of evaluation rows.

    With ``require_logs`` only unit-test problems whose test has practice
    logs are kept; otherwise every scored pair is kept and missing blocks are
    filled. Missing numbers become ``fill`` and missing categories all zeros
    as the last step.
    """
    ev = (evaluation.select(F.col("assignment_log_id").alias("ev_test"),
                            F.col("problem_id").alias("ev_problem"), F.col("id").cast("bigint").alias("ev_id"))
          .join(scores.select(F.col("assignment_log_id").alias("ev_test"),
                              F.col("problem_id").alias("ev_problem"), F.col("score").alias("true_score")),
                ["ev_test", "ev_problem"]))
    wide = feature_rows(train, evaluation, rels, logs, assignments, sequences, problems, require_logs, ev)
    is_eval = F.col("score").isNull()
    out = wide.where(~is_eval | F.col("ev_test").isNotNull()).select(
        *[c for c in wide.columns if c not in ("score", *ev.columns)],
        F.coalesce("score", "true_score").alias("score"), F.col("ev_id").alias("id"),
        F.when(is_eval, F.lit("eval")).otherwise(F.lit("train")).alias("split"))
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c) for c in number_columns(out)]
    return encode_categories(out.select(*ID_COLS, *numbers, *FOLDER_LEVELS, *PROBLEM_CATEGORIES), sequences, problems)


def feature_rows(train, evaluation, rels, logs, assignments, sequences, problems,
                 require_logs: bool = True, true_scores: DataFrame | None = None) -> DataFrame:
    """Wide rows per distinct (unit test, problem) of score rows, score NULL for evaluation.

    An evaluation row takes one output row per match in ``true_scores`` (``ev_test``, ``ev_problem``, ...), with its columns.

    Categories stay text here, so that joins and shuffles carry short rows;
    ``encode_categories`` turns them into vectors at the end.
    """
    if require_logs:
        act = A.action_features(train, evaluation, rels, logs)
    else:
        pairs = A.feature_pairs(train, evaluation).select("unit_test_assignment_log_id", "problem_id",
                                                          F.col("score").cast("int"))
        act = pairs.join(A.action_features(train, evaluation, rels, logs).drop("score"),
                         ["unit_test_assignment_log_id", "problem_id"], "left")
    asg = D.assignment_features(train, evaluation, rels, assignments).select(
        "unit_test_assignment_log_id", "problem_id", "notfinish_percent")
    seq = sequence_levels(train, evaluation, assignments, sequences)
    prob = problem_values(problems, train, evaluation)
    who = assignments.select(F.col("assignment_log_id").alias("unit_test_assignment_log_id"),
                             "student_id", "teacher_id", "class_id")
    # The problem's many values come last, so that no other join has to shuffle them.
    rows = act.join(asg, ["unit_test_assignment_log_id", "problem_id"], "left")
    if true_scores is not None:
        # A training row (score known) matches no evaluation row.
        rows = rows.join(true_scores, (rows["unit_test_assignment_log_id"] == true_scores["ev_test"])
                         & (rows["problem_id"] == true_scores["ev_problem"]) & rows["score"].isNull(), "left")
    return (rows.join(seq, "unit_test_assignment_log_id", "left")
            .join(who, "unit_test_assignment_log_id", "left")
            .join(prob, "problem_id", "left"))


def feature_columns(df: DataFrame) -> list[str]:
    """All features: numbers and one-hot vectors."""
    return [c for c in df.columns if c not in ID_COLS]


def number_columns(df: DataFrame) -> list[str]:
    """The features that are numbers, not categories."""
    return [c for c in feature_columns(df)
            if not c.endswith(ONEHOT) and c not in (*FOLDER_LEVELS, *PROBLEM_CATEGORIES)]


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """z-score columns with the mean and population std of ``fit_on`` (training rows).

    Zero-variance columns are only centred. One aggregate pass computes
    every column's statistics.
    """
    src = fit_on if fit_on is not None else df
    aggs = [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)] + \
           [F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]
    st = src.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        m = st[f"m_{i}"] or 0.0
        s = st[f"s_{i}"]
        s = s if s and s > 1e-12 else 1.0
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *out)


def standardize_features(features: DataFrame) -> DataFrame:
    """Numbers scaled with statistics of the training rows only; one-hot vectors stay 0/1 and sparse."""
    return standardize(features, number_columns(features), features.where(F.col("split") == "train"))


def feature_vectors(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """All given numbers and vectors, one after the other, in one vector that knows their names."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def vector_names(df: DataFrame, column: str = "features") -> list[str]:
    """The name of every place of a vector made by ``feature_vectors``."""
    kinds = df.schema[column].metadata["ml_attr"]["attrs"].values()
    return [a["name"] for a in sorted((a for kind in kinds for a in kind), key=lambda a: a["idx"])]
