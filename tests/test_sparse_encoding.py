import math
from tabsift.operators.sparse_encoding import SparseEncoder
from tests.support import assert_rows_equal

SCHEMA = "`a.b` string, none string, value bigint, rank double"


def test_saved_encoder_keeps_bigint_precision_and_ignores_unseen_values(
    spark, frame, tmp_path
):
    rows = [
        ("x", None, 2**62 + 1, math.nan),
        (None, None, 2**62, 10.0),
        ("x", None, None, 9.0),
    ]
    df = frame(SCHEMA, rows)
    SparseEncoder.fit(df, df.columns).save(spark, f"{tmp_path}/encoder")
    encoder = SparseEncoder.load(spark, f"{tmp_path}/encoder")
    categories = [("a.b", "x"), ("value", str(2**62)), ("value", str(2**62 + 1))]
    categories += [("rank", "9.0"), ("rank", "10.0")]
    assert_rows_equal(
        encoder.indicators(), [(*pair, i) for i, pair in enumerate(categories)]
    )
    encoded_df = encoder.transform(frame(SCHEMA, [("new", "new", 2**62 + 1, 10.0)]))
    assert (encoder.n_indicators, encoded_df.first().hot_indices) == (5, [2, 4])
