from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitledger.functions import amounts as A

from bruteforce import clean_payment_amount, coerce_amount, signed_amount

CASES = ["INR 1,234.50", "-12.50", "*(1,500.00)", "Rs. 500", "Rs. 1,000.50", "n/a", "", None,
         "(194.22)", "INR -12.50", "-1,234.50", " 7.005 ", "1.", ".5", "12", "abc", "USD  3.10",
         "--5", "1-2", "(1,2,3.4)", "1.2.3", "99999999999999999.99"]


@pytest.mark.parametrize("fn,expected_fn", [
    (A.signed_amount, signed_amount), (A.coerce_amount, coerce_amount),
    (A.clean_payment_amount, clean_payment_amount)])
def test_amount_rules_match_bruteforce(spark, fn, expected_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "i int, v string")
    got = {r.i: r.a for r in df.select("i", fn(F.col("v")).alias("a")).collect()}
    for i, v in enumerate(CASES):
        want = expected_fn(v)
        if want is not None and abs(want) >= Decimal("1e16"):
            want = None
        assert got[i] == want, (v, got[i], want)


def test_documented_examples(spark):
    df = spark.createDataFrame([("INR 1,234.50",), ("*(1,500.00)",), ("Rs. 500",), ("n/a",)], "v string")
    got = [r.a for r in df.select(A.signed_amount(F.col("v")).alias("a")).collect()]
    assert got == [Decimal("1234.50"), Decimal("-1500.00"), Decimal("500.00"), None]
    compat = [r.a for r in df.select(A.coerce_amount(F.col("v")).alias("a")).collect()]
    assert compat == [Decimal("1234.50"), Decimal("1500.00"), Decimal("0.50"), None]
