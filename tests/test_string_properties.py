"""String operations against plain-Python statements of the same rules, on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwright.functions import strings as S

TEXT = st.text(alphabet=st.sampled_from(list("ab c\t\nÉé’&.$0")), max_size=12)


def _lpad(s, n, p):
    return s[:n] if len(s) >= n else p * (n - len(s)) + s


def _rpad(s, n, p):
    return s[:n] if len(s) >= n else s + p * (n - len(s))


@settings(max_examples=4, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=40), n=st.integers(0, 8), start=st.integers(0, 8))
def test_string_ops_follow_their_rules(spark, values, n, start):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    c = F.col("s")
    out = df.select("i", "s", S.op_trim(c).alias("trim"), S.op_ltrim(c).alias("ltrim"),
                    S.op_rtrim(c).alias("rtrim"), S.op_left(c, n).alias("left"),
                    S.op_right(c, n).alias("right"), S.op_substring(c, start, n).alias("sub"),
                    S.op_pad_left(c, n, "0").alias("lpad"), S.op_pad_right(c, n, ".").alias("rpad"),
                    S.op_replace(c, ".", "[$0]").alias("rep"), S.op_upper(c).alias("up")).collect()
    for r in out:
        s = r.s
        assert r.trim == s.strip(" ") and r.ltrim == s.lstrip(" ") and r.rtrim == s.rstrip(" ")
        assert r.left == s[:n] and r.right == (s[-n:] if n else "")
        assert r.sub == s[start:start + n]
        assert r.lpad == _lpad(s, n, "0") and r.rpad == _rpad(s, n, ".")
        assert r.rep == s.replace(".", "[.]")
        assert r.up == s.upper()
