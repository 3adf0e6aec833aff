"""The strict JSON check agrees with Python's json module on generated texts.

The texts are generated for the test: JSON values, then mutated with
trailing prose, single quotes, truncation, NaN and repeated keys.
"""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentarena.functions import jsonx

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=8))
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)),
    max_leaves=8,
)


def mutate(text: str, how: int) -> str:
    if how == 1:
        return text + " thanks"
    if how == 2:
        return text.replace('"', "'")
    if how == 3:
        return text[: max(0, len(text) - 1)]
    if how == 4:
        return "  " + text + "\n"
    if how == 5:
        return text.replace("1", "NaN", 1)
    if how == 6:
        return '{"intent":"a","intent":' + text + "}"
    return text


def python_strict(text):
    def bad(_):
        raise ValueError

    try:
        v = json.loads(text, parse_constant=bad)
    except ValueError:
        return False, None
    return True, json.dumps(v, sort_keys=True)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(values, st.integers(0, 6)), min_size=20, max_size=40))
def test_strict_json_matches_python(spark, cases):
    texts = [mutate(json.dumps(v, ensure_ascii=False), how) for v, how in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    w = jsonx.wrap(F.col("t"))
    rows = df.select("i", jsonx.wrapped_ok(w).alias("ok"), F.to_json(jsonx.wrapped_value(w)).alias("j")).collect()
    for r in rows:
        ok, canon = python_strict(texts[r.i])
        assert r.ok == ok, texts[r.i]
        if ok:
            assert json.dumps(json.loads(r.j), sort_keys=True) == canon, texts[r.i]
