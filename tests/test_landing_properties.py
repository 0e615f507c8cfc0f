"""Body landing checked against Python's strict JSON parser as a brute-force
reference, over generated bodies: well-formed objects with repeated keys,
escapes and nested values, and corrupted variants of them."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casebook.sources.requests import parse_body

FIELDS = ["title", "value"]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.decimals(min_value=-99999, max_value=99999, places=2).map(lambda d: float(d)).filter(lambda f: f != int(f)),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12),
)
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), scalars, max_size=2))
pairs = st.lists(st.tuples(st.sampled_from(["title", "value", "id", "Title", "ong_id"]), values), max_size=5)


def dumps(items, ascii_only, spaced):
    sep = (", ", ": ") if spaced else (",", ":")
    inner = sep[0].join(json.dumps(k) + sep[1] + json.dumps(v, ensure_ascii=ascii_only, separators=sep) for k, v in items)
    return "{" + inner + "}"


corruptions = st.sampled_from(["none", "truncate", "trailing", "array", "quotes", "extra_brace", "blank"])


def corrupt(body, how):
    return {
        "none": body,
        "truncate": body[: max(1, len(body) // 2)],
        "trailing": body + " x",
        "array": "[" + body + "]",
        "quotes": body.replace('"', "'"),
        "extra_brace": body + "}",
        "blank": "  ",
    }[how]


def expected(body):
    """(malformed, title, value) as the brute-force parser sees them; field
    values are Python values, None when absent or JSON null."""

    def reject(value):
        raise ValueError(value)

    try:
        obj = json.loads(body, parse_constant=reject)
    except ValueError:
        return (True, None, None)
    if not isinstance(obj, dict):
        return (True, None, None)
    return (False, obj.get("title"), obj.get("value"))


def literal(body, key):
    """The text that stands for the last value of a key in a JSON object."""
    decoder, at, found = json.JSONDecoder(), body.index("{") + 1, None
    skip = lambda at: at + len(body[at:]) - len(body[at:].lstrip(" \t\r\n,:"))
    while body[skip(at)] != "}":
        name, at = decoder.raw_decode(body, skip(at))
        start = skip(at)
        _, at = decoder.raw_decode(body, start)
        found = body[start:at] if name == key else found
    return found


def same_field(got, want, body, key):
    """A JSON string lands as its text; any other value as the client wrote it."""
    if want is None or isinstance(want, str):
        return got == want
    return got == literal(body, key)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    bodies=st.lists(
        st.tuples(pairs, st.booleans(), st.booleans(), corruptions), min_size=1, max_size=25
    )
)
def test_landing_matches_python_json(spark, bodies):
    texts = [corrupt(dumps(items, ascii_only, spaced), how) for items, ascii_only, spaced, how in bodies]
    df = spark.createDataFrame(list(enumerate(texts)), "request_id long, body string")
    got = {r.request_id: (r.malformed, r.title, r.value) for r in parse_body(df, FIELDS).collect()}
    for i, text in enumerate(texts):
        malformed, title, value = expected(text)
        assert got[i][0] == malformed, text
        assert same_field(got[i][1], title, text, "title"), text
        assert same_field(got[i][2], value, text, "value"), text
