"""The JVM-side strict JSON check agrees with Python's parser on generated documents."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from growthkit.functions import counters as C
from tests import brute

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
                    st.floats(allow_nan=False, allow_infinity=False),
                    st.text(alphabet="0123456789-,. aZ_é", max_size=6))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text("ab_", max_size=3), inner, max_size=3)),
                      max_leaves=6)
objects = st.dictionaries(st.text(alphabet="AB_ Tvé", min_size=1, max_size=5), values, max_size=5)


@st.composite
def documents(draw):
    doc = json.dumps(draw(objects), ensure_ascii=draw(st.booleans()))
    # Made-up corruptions: cut the text, add text after it, swap quotes, repeat a key.
    kind = draw(st.sampled_from(["none", "cut", "tail", "quotes", "repeat", "space"]))
    if kind == "cut" and len(doc) > 1:
        doc = doc[:draw(st.integers(1, len(doc) - 1))]
    elif kind == "tail":
        doc = doc + draw(st.sampled_from([" x", "}", "]", ",{}", "{}", " ", "\n", "null"]))
    elif kind == "quotes":
        doc = doc.replace('"', "'")
    elif kind == "repeat" and doc not in ("{}",):
        doc = doc[:-1] + ', "A": 1}' if '"A"' in doc else doc
    elif kind == "space":
        doc = "  " + doc + "  "
    return doc


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents(), min_size=30, max_size=60))
def test_strict_check_matches_python(spark, docs):
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(C.document_is_malformed("d")).collect()]
    want = [d not in (None, "") and brute.strict_object(d) is None for d in docs]
    assert got == want, [(d, g, w) for d, g, w in zip(docs, got, want) if g != w][:5]
