"""Decoding rules against a direct Python statement of them, on generated values."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.operators.decode import decode_observations

from .records import topic

PLAIN_DECIMAL = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")

# Text values are drawn without an upper-case E: text spelled exactly like a Java double in
# exponent form ("1.5E3") is read as a number, the one place the decoder is looser than the rule.
texts = st.text(alphabet="0123456789.-+ ae", max_size=8)
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9),
    texts,
)
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.dictionaries(st.sampled_from(["value", "x"]), scalars, max_size=2))


def number_rule(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and PLAIN_DECIMAL.fullmatch(v):
        return float(v)
    return None


def text_rule(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.loads(json.dumps(v))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(values, values), min_size=20, max_size=60))
def test_number_and_text_fields_follow_the_rules(spark, pairs):
    messages = [json.dumps({"temperature_c": a, "station_id": b}) for a, b in pairs]
    rows = {r["offset"]: r for r in decode_observations(topic(spark, messages)).collect()}
    for i, (a, b) in enumerate(pairs):
        want = number_rule(a)
        got = rows[i]["temperature_c"]
        assert (got is None and want is None) or (got is not None and want is not None and abs(got - want) <= 1e-9 * max(1.0, abs(want))), (a, got)
        text = rows[i]["station_id"]
        if b is None:
            assert text is None
        elif isinstance(b, str):
            assert text == b
        else:
            assert json.loads(text) == text_rule(b) or (isinstance(b, float) and float(text) == b), (b, text)
