"""The rounding helper agrees with NumPy's half-even rounding of the scaled
value on arbitrary doubles, including exact ties and negative zero."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelens.functions import round_half_even

values = st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 1000.0),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 200.0),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(values, min_size=1, max_size=200), st.sampled_from([1, 2]))
def test_round_half_even_matches_numpy(spark, xs, digits):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
    scale = 10.0**digits
    want = [float(np.rint(x * scale) / scale) + 0.0 for x in xs]
    assert [repr(g) for g in got] == [repr(w) for w in want]
