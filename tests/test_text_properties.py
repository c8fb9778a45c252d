"""Generated texts: Spark expressions against direct Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from learnlens.functions import exprs as X

# Letters, digits, punctuation, accents, symbols and several kinds of white space.
ALPHABET = st.sampled_from(list("aZ09 .,-_[]!éÉßø²€\t\n  　\x1fKkİ"))
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=30)


def clean_py(t):
    t = (t or "").lower()
    t = re.sub(r"[^a-zA-Z0-9\s]", "", t)
    return re.sub(r"\s+", " ", t).strip()


def items_py(t):
    if t is None:
        return None
    # Blanks are spaces; other white space stays part of an item.
    return [x.strip(" ") for x in t.replace("[", "").replace("]", "").split(",") if x.strip(" ") != ""]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.clean_text("t")).collect()]
    assert got == [clean_py(t) for t in texts]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_list_items_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.list_items("t")).collect()]
    assert got == [items_py(t) for t in texts]
