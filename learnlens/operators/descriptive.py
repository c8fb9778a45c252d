"""Descriptive tables behind the data report.

Each function is a small aggregate over one or two tables. Dimension tables
(problems, sequences) do not grow with the log volume; joins against them
are left to the planner, which broadcasts them when their measured size is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions import exprs as X


def avg_score_by_grade(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Mean unit-test score per grade of the tested problem's skill code, 2 places half-even."""
    rows = scores.select("problem_id", "score").join(
        problems.select("problem_id", X.code_grade("problem_skill_code").alias("grade")),
        "problem_id")
    return (rows.where(F.col("grade").isNotNull()).groupBy("grade")
            .agg(F.bround(F.avg("score"), 2).alias("mean_score"),
                 F.count(F.lit(1)).alias("n_rows")))


def score_distribution(scores: DataFrame) -> DataFrame:
    """Rows per non-null score value with its display label."""
    label = F.create_map(*[F.lit(x) for kv in X.SCORE_LABELS.items() for x in kv])
    return (scores.where(F.col("score").isNotNull()).groupBy("score")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("score").cast("int"), F.try_element_at(label, F.col("score")).alias("score_label"),
                    "n_rows"))


def sequence_problem_pairs(sequences: DataFrame) -> DataFrame:
    """One row per distinct (sequence, listed problem) of the sequence list text."""
    return (sequences.select("sequence_id",
                             F.explode(X.list_items("sequence_problem_ids")).alias("problem_id"))
            .distinct())


def _mean_count(pairs: DataFrame) -> DataFrame:
    per_seq = pairs.groupBy("sequence_id").agg(F.count(F.lit(1)).alias("n"))
    return per_seq.agg(F.count(F.lit(1)).alias("n_sequences"),
                       F.avg("n").alias("mean_problems"))


def problems_per_sequence_mean(sequences: DataFrame) -> DataFrame:
    """Mean number of distinct listed problems over sequences with at least one."""
    return _mean_count(sequence_problem_pairs(sequences))


def tested_problems_per_sequence_mean(scores: DataFrame, sequences: DataFrame) -> DataFrame:
    """Mean number of distinct unit-test problems per sequence list, over sequences with one."""
    tested = scores.select("problem_id").distinct()
    return _mean_count(sequence_problem_pairs(sequences).join(tested, "problem_id", "left_semi"))


def problems_per_type(problems: DataFrame) -> DataFrame:
    """Problems per non-null problem type, smallest first."""
    return (problems.where(F.col("problem_type").isNotNull()).groupBy("problem_type")
            .agg(F.count(F.lit(1)).alias("n_problems"))
            .orderBy("n_problems", "problem_type"))


def tutoring_availability_share(logs: DataFrame) -> DataFrame:
    """Share of distinct (problem, tutoring kind) pairs per kind."""
    label = F.create_map(*[F.lit(x) for kv in X.TUTORING_LABELS.items() for x in kv])
    pairs = (logs.where(F.col("problem_id").isNotNull() & F.col("available_core_tutoring").isNotNull())
             .select("problem_id", "available_core_tutoring").distinct())
    counts = pairs.groupBy("available_core_tutoring").agg(F.count(F.lit(1)).alias("n_problems"))
    return counts.select(
        "available_core_tutoring",
        F.try_element_at(label, F.col("available_core_tutoring")).alias("tutoring_label"),
        "n_problems",
        (F.col("n_problems") / F.sum("n_problems").over(Window.partitionBy())).alias("share"))


def _training_folders(train: DataFrame, assignments: DataFrame, sequences: DataFrame) -> DataFrame:
    a = assignments.select("assignment_log_id", "sequence_id")
    s = sequences.select("sequence_id", "sequence_folder_path_level_2", "sequence_folder_path_level_3")
    return train.select("assignment_log_id", "score").join(a, "assignment_log_id").join(s, "sequence_id")


def grade_folder_score_mean(train: DataFrame, assignments: DataFrame, sequences: DataFrame) -> DataFrame:
    """Mean training score per grade/course folder of the assigned sequence."""
    rows = _training_folders(train, assignments, sequences)
    return (rows.where(F.col("sequence_folder_path_level_2").isNotNull())
            .groupBy("sequence_folder_path_level_2")
            .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_rows")))


def topic_score_mean(train: DataFrame, assignments: DataFrame, sequences: DataFrame) -> DataFrame:
    """Mean training score per (grade folder, unit folder) with a readable label."""
    rows = _training_folders(train, assignments, sequences)
    g = (rows.where(F.col("sequence_folder_path_level_2").isNotNull()
                    & F.col("sequence_folder_path_level_3").isNotNull())
         .groupBy("sequence_folder_path_level_2", "sequence_folder_path_level_3")
         .agg(F.avg("score").alias("mean_score")))
    topic = X.after_first_dash("sequence_folder_path_level_3")
    return g.select("sequence_folder_path_level_2", "sequence_folder_path_level_3",
                    topic.alias("topic"),
                    F.concat(F.col("sequence_folder_path_level_2"), F.lit(" / "), topic).alias("label"),
                    "mean_score")


def _ranked(df: DataFrame, n: int, descending: bool) -> DataFrame:
    m = F.col("mean_score")
    order = [m.desc_nulls_last() if descending else m.asc_nulls_last(),
             F.col("sequence_folder_path_level_2"), F.col("sequence_folder_path_level_3")]
    # A global top-n: Spark plans this as a per-partition top-n then one
    # small merge (TakeOrderedAndProject), never a full sort.
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "sequence_folder_path_level_2", "sequence_folder_path_level_3",
                      "topic", "label", "mean_score")


def topic_score_top10(train, assignments, sequences, n: int = 10) -> DataFrame:
    return _ranked(topic_score_mean(train, assignments, sequences), n, True)


def topic_score_bottom10(train, assignments, sequences, n: int = 10) -> DataFrame:
    return _ranked(topic_score_mean(train, assignments, sequences), n, False)


def skill_code_parts(problems: DataFrame) -> DataFrame:
    c = "problem_skill_code"
    return problems.select("problem_id", c, X.code_grade(c).alias("grade"),
                           X.code_domain(c).alias("domain"),
                           *[X.code_part(c, i).alias(f"part_{i}") for i in range(1, 5)])


def clean_skill_descriptions(problems: DataFrame) -> DataFrame:
    return problems.select("problem_id",
                           X.clean_text("problem_skill_description").alias("clean_description"))


def problem_text_vectors(problems: DataFrame) -> DataFrame:
    return problems.select("problem_id", X.parse_vector("problem_text_bert_pca").alias("vector"))


def multipart_frequency(train: DataFrame, evaluation: DataFrame, problems: DataFrame) -> DataFrame:
    """Score rows (training + evaluation, copies included) per multipart group."""
    rows = train.select("problem_id").unionByName(evaluation.select("problem_id"))
    per_problem = rows.groupBy("problem_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_problem.join(problems.select("problem_id", "problem_multipart_id"), "problem_id")
            .where(F.col("problem_multipart_id").isNotNull())
            .groupBy("problem_multipart_id").agg(F.sum("n").cast("bigint").alias("frequency")))


def unfinished_share(rels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per unit test: linked in-unit assignments, unfinished ones, and their share."""
    details = assignments.select(F.col("assignment_log_id").alias("in_unit_assignment_log_id"),
                                 F.col("assignment_end_time").isNull().cast("int").alias("notfinish"))
    links = rels.where(F.col("unit_test_assignment_log_id").isNotNull())
    joined = links.join(details, "in_unit_assignment_log_id", "left")
    g = joined.groupBy("unit_test_assignment_log_id").agg(
        F.count_distinct("in_unit_assignment_log_id").alias("n_in_unit"),
        F.coalesce(F.sum("notfinish"), F.lit(0)).cast("bigint").alias("n_unfinished"))
    return g.withColumn("notfinish_percent",
                        F.bround(F.try_divide(F.col("n_unfinished").cast("double"),
                                              F.col("n_in_unit")), 4))


def assignment_features(train: DataFrame, evaluation: DataFrame, rels: DataFrame,
                        assignments: DataFrame) -> DataFrame:
    """Per unit-test problem with links: the test's sequence and unfinished share."""
    pairs = (train.select("assignment_log_id", "problem_id")
             .unionByName(evaluation.select("assignment_log_id", "problem_id")).distinct()
             .withColumnRenamed("assignment_log_id", "unit_test_assignment_log_id"))
    share = unfinished_share(rels, assignments)
    seq = assignments.select(F.col("assignment_log_id").alias("unit_test_assignment_log_id"),
                             "sequence_id")
    return (pairs.join(share, "unit_test_assignment_log_id")
            .join(seq, "unit_test_assignment_log_id", "left")
            .select("unit_test_assignment_log_id", "problem_id", "sequence_id", "n_in_unit",
                    "notfinish_percent"))
