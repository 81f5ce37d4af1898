"""Property tests: the Spark expressions against plain-Python statements of the same rules."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.functions.bits import rotate_left
from rivulet.functions.text import normalize_text

# Letters, digits, punctuation, ASCII white space and a few accented letters and Unicode spaces.
ALPHABET = string.ascii_letters + string.digits + string.punctuation + " \t" + "éÑüß  "
UNICODE_WS = " \t\n\x0b\x0c\r\x85\xa0                　"


def clean(text: str) -> str:
    low = text.lower()
    kept = "".join(c for c in low if ("a" <= c <= "z") or ("0" <= c <= "9") or c in UNICODE_WS)
    return kept.strip(UNICODE_WS)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_normalize_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.c for r in df.select("i", normalize_text("value").alias("c")).collect()}
    assert got == {i: clean(v) for i, v in enumerate(lines)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=12, max_size=12), st.integers(-30, 30))
def test_rotation_matches_python(spark, bits, d):
    df = spark.createDataFrame([(bits,)], "b array<tinyint>")
    got = df.select(rotate_left(df.b, d, 12).alias("r")).first().r
    assert got == [bits[(i + d) % 12] for i in range(12)]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789 -.a²", max_size=12), min_size=1, max_size=10))
def test_numeric_tokens_match_python(spark, lines):
    from rivulet.operators.signals import numeric_tokens
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(lines)], "source string, line_no long, value string")
    got = sorted((r.line_no, r.token_pos, r.token) for r in numeric_tokens(df).collect())
    want = sorted((i, p, t) for i, v in enumerate(lines) for p, t in enumerate(v.split(" "))
                  if re.fullmatch(r"[0-9]+", t))
    assert got == want
