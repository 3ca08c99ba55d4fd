import random
from decimal import ROUND_HALF_UP, Decimal

from settlekit.functions import money


def test_convert_rounds_once_half_away_from_zero(spark):
    random.seed(7)
    cases = [(Decimal("0.049999"), Decimal("10.0000")), (Decimal("0.060000"), Decimal("12.0000")), (Decimal("-0.060000"), Decimal("12.0000"))]
    for _ in range(300):
        u = Decimal(random.randint(-10**12, 10**12)).scaleb(-6)
        r = Decimal(random.randint(1, 200000)).scaleb(-4)
        cases.append((u, r))
    df = spark.createDataFrame(cases, "u decimal(38,6), r decimal(12,4)")
    got = [row["p"] for row in df.select(money.convert(df["u"], df["r"]).alias("p")).collect()]
    for (u, r), p in zip(cases, got):
        assert p == (u / r).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (u, r)


def test_zero_rate_gives_null(spark):
    df = spark.createDataFrame([(Decimal("1.000000"), Decimal("0.0000"))], "u decimal(38,6), r decimal(12,4)")
    assert df.select(money.convert(df["u"], df["r"]).alias("p")).first()["p"] is None
