"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 action names of the action log, in alphabetical order.
ACTIONS = (
    "answer_requested", "assignment_finished", "assignment_resumed", "assignment_started",
    "continue_selected", "correct_response", "explanation_requested", "hint_requested",
    "live_tutor_requested", "open_response", "problem_finished", "problem_started",
    "skill_related_video_requested", "wrong_response",
)

# The four kinds of core tutoring a problem can offer.
TUTORING_KINDS = ("answer", "explanation", "hint", "no_tutoring")

# Display labels of the tutoring kinds and of the two score values in reports.
TUTORING_LABELS = {"answer": "Answer", "explanation": "Explanation", "hint": "Hint",
                   "no_tutoring": "No tutoring"}
SCORE_LABELS = {0: "Score 0", 1: "Score 1"}

# Actions that show the student needed help or failed: they make a practice
# problem count as not solved unless an open response was given.
HELP_OR_WRONG = ("wrong_response", "hint_requested", "explanation_requested",
                 "live_tutor_requested", "skill_related_video_requested", "answer_requested")

# Help requests counted by problem activity.
HELP_REQUESTS = ("hint_requested", "explanation_requested", "answer_requested",
                 "skill_related_video_requested", "live_tutor_requested")

# Actions that belong to the assignment, not to one problem.
ASSIGNMENT_ACTIONS = ("assignment_started", "assignment_finished", "assignment_resumed")

# Problem settings logged on problem_started rows.
SETTINGS = ("max_attempts", "available_core_tutoring", "score_viewable", "continuous_score_viewable")
NUMERIC_SETTINGS = ("max_attempts", "score_viewable", "continuous_score_viewable")

POS_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with x/0 = +inf for x > 0 and 0/0 = NULL (never NaN, never an error)."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return (F.when(d != 0, n / d)
            .when((d == 0) & (n > 0), F.lit(POS_INF))
            .otherwise(F.lit(None).cast("double")))


def clip1(x: str | Column) -> Column:
    """min(x, 1), keeping NULL as NULL."""
    c = col(x)
    return F.when(c > 1, F.lit(1.0)).otherwise(c)


def safe_share(num: str | Column, den: str | Column, empty: float = 0.0) -> Column:
    """num / den, or ``empty`` when den is 0 or NULL."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(empty)).otherwise(n / d)


def indicator(c: str | Column, value) -> Column:
    """1 if c equals value exactly, else 0 (NULL gives 0)."""
    return F.when(col(c) == F.lit(value), 1).otherwise(0)


def one_hot(c: str, values, prefix: str | None = None) -> list[Column]:
    """One 0/1 int column ``<prefix>_<value>`` per value of a closed vocabulary."""
    p = prefix or c
    return [indicator(c, v).alias(f"{p}_{v}") for v in values]


def count_if(cond: Column) -> Column:
    """Rows where cond holds, as bigint (0 when none, not NULL)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def code_grade(code: str | Column) -> Column:
    """Text of a dotted skill code before its first '.', the whole code if it has none."""
    return F.substring_index(col(code), ".", 1)


def code_domain(code: str | Column) -> Column:
    """First two '.'-parts of a dotted skill code, the whole code if it has one part."""
    return F.substring_index(col(code), ".", 2)


def code_part(code: str | Column, i: int) -> Column:
    """Part i (1-based) of a dotted code, NULL where the code has fewer parts."""
    return F.get(F.split(col(code), r"\."), i - 1)


def list_items(text: str | Column) -> Column:
    """Items of a list written as text ``[a,b, c]``: brackets removed, split on ',',
    blanks trimmed, empty items dropped. NULL text gives NULL."""
    parts = F.split(F.translate(col(text), "[]", ""), ",")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def parse_vector(text: str | Column, size: int = 32) -> Column:
    """A bracketed list of numbers written as text, as array<double>.

    NULL when the text is NULL, any item is not a number, or the count is
    not ``size``. Scientific notation is accepted.
    """
    items = F.split(F.translate(col(text), "[]", ""), ",")
    nums = F.transform(items, lambda x: F.trim(x).try_cast("double"))
    ok = (F.size(items) == size) & F.forall(nums, lambda x: x.isNotNull())
    return F.when(col(text).isNotNull() & ok, nums)


def clean_text(text: str | Column) -> Column:
    """Lower-case, drop everything but ASCII letters, digits and white space,
    squeeze white-space runs (no-break space included) to one space, trim.
    NULL counts as empty text."""
    t = F.lower(F.coalesce(col(text), F.lit("")))
    # Python's notion of white space: Unicode White_Space plus the four
    # information-separator controls.
    t = F.regexp_replace(t, r"(?U)[\s\x1c-\x1f]+", " ")
    t = F.regexp_replace(t, r"[^a-z0-9 ]", "")
    t = F.regexp_replace(t, r" +", " ")
    return F.trim(t)


def after_first_dash(text: str | Column) -> Column:
    """Text after the first '-', trimmed; NULL when there is no '-'."""
    c = col(text)
    return F.when(F.instr(c, "-") > 0, F.trim(F.regexp_extract(c, r"(?s)^[^-]*-(.*)$", 1)))


def prefixed(prefix: str, c: str | Column) -> Column:
    """Node id: kind prefix + id (NULL id stays NULL)."""
    return F.concat(F.lit(prefix), col(c))
