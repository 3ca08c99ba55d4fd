"""Exchange-rate documents: validation, versions, timelines and the as-of lookup.

A rate document is a JSON object mapping a currency code to the value of one unit in a
common union currency. Its history is small and grows with calendar time (a version
every few minutes), not with the order volume, so version tables are broadcast after a
row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small
from settlekit.functions import json_values as J

RATE_COLUMNS = [c.lower() for c in schemas.REQUIRED_CURRENCIES]


def versions(rate_documents: DataFrame) -> DataFrame:
    """One row per distinct valid_from with its validation.

    Columns: valid_from, usable, problem, extra_codes, and one DECIMAL(12,4) rate
    column per required currency (rmb, usd, jpy, eur), null unless usable. Problems,
    first that applies: null_document, not_json, missing_code, bad_value.
    """
    docs = rate_documents.dropDuplicates(["valid_from"])
    v = J.parse(F.col("document"))
    is_object = F.coalesce(J.json_type(v).startswith("OBJECT") & J.ends_as_object(F.col("document")), F.lit(False))
    fields = {c: J.field(v, c) for c in schemas.REQUIRED_CURRENCIES}
    missing = [f.isNull() | (J.json_type(f) == "VOID") for f in fields.values()]
    values = {c: J.decimal_value(f) for c, f in fields.items()}
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | m
    any_bad = F.lit(False)
    for val in values.values():
        any_bad = any_bad | val.isNull()
    problem = (
        F.when(F.col("document").isNull(), F.lit("null_document"))
        .when(~is_object, F.lit("not_json"))
        .when(any_missing, F.lit("missing_code"))
        .when(any_bad, F.lit("bad_value"))
    )
    keys = J.object_keys(F.col("document"))
    extra = F.when(
        is_object,
        F.size(F.filter(keys, lambda k: ~k.isin(*schemas.REQUIRED_CURRENCIES))),
    ).otherwise(F.lit(0))
    staged = docs.select(
        "valid_from",
        problem.alias("problem"),
        extra.cast("int").alias("extra_codes"),
        *[values[c].alias(f"_{c.lower()}") for c in schemas.REQUIRED_CURRENCIES],
    )
    usable = F.col("problem").isNull()
    return staged.select(
        "valid_from",
        usable.alias("usable"),
        "problem",
        "extra_codes",
        *[F.when(usable, F.col(f"_{c}")).cast(schemas.RATE).alias(c) for c in RATE_COLUMNS],
    )


def rate_document_check(rate_documents: DataFrame) -> DataFrame:
    return versions(rate_documents).select("valid_from", "usable", "problem", "extra_codes")


def unusable_versions(rate_documents: DataFrame) -> DataFrame:
    """Versions to quarantine, with the reason and the raw document."""
    docs = rate_documents.dropDuplicates(["valid_from"])
    return versions(rate_documents).filter(~F.col("usable")).join(docs, "valid_from").select(
        "valid_from", "problem", "document"
    )


def lookup(code: Column, rmb: Column, usd: Column, jpy: Column, eur: Column) -> Column:
    """Rate of a currency code under one version: exact, case-sensitive match of RMB,
    USD, JPY or EUR; CNY is an alias of RMB; any other code, or null, has rate 0."""
    by_code = {"RMB": rmb, "USD": usd, "JPY": jpy, "EUR": eur}
    expr = None
    for c in schemas.KNOWN_CODES:
        target = by_code[schemas.CURRENCY_ALIASES.get(c, c)]
        expr = F.when(code == c, target) if expr is None else expr.when(code == c, target)
    return expr.otherwise(F.lit(0).cast(schemas.RATE)).cast(schemas.RATE)


def _stack_codes(df: DataFrame, keep: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', {c.lower()}" for c in schemas.REQUIRED_CURRENCIES)
    return df.select(*keep, F.expr(f"stack({len(schemas.REQUIRED_CURRENCIES)}, {pairs}) as (currency, rate)"))


def rate_snapshot(rate_documents: DataFrame) -> DataFrame:
    """The four rates of the current (latest) version, or no rows when it is unusable."""
    vs = versions(rate_documents)
    latest = vs.agg(F.max("valid_from").alias("valid_from"))
    current = vs.join(latest, "valid_from").filter("usable")
    return _stack_codes(current, []).select("currency", F.col("rate").cast(schemas.RATE))


def _timeline(vs: DataFrame) -> DataFrame:
    # The version table grows with calendar time only; one ordered pass is cheap.
    w = Window.orderBy("valid_from")
    return vs.withColumn("valid_to", F.lead("valid_from").over(w))


def rate_timeline(rate_documents: DataFrame) -> DataFrame:
    t = _timeline(versions(rate_documents)).filter("usable")
    return _stack_codes(t, ["valid_from", "valid_to"]).select(
        "valid_from", "valid_to", "currency", F.col("rate").cast(schemas.RATE)
    )


def rate_moves(rate_documents: DataFrame) -> DataFrame:
    u = _stack_codes(versions(rate_documents).filter("usable"), ["valid_from"])
    w = Window.partitionBy("currency").orderBy("valid_from")
    prev = u.withColumn("previous", F.lag("rate").over(w)).filter(F.col("previous").isNotNull())
    change = (F.col("rate") - F.col("previous")).cast("decimal(13,4)")
    return prev.select(
        "valid_from",
        "currency",
        F.col("rate").cast(schemas.RATE).alias("rate"),
        F.col("previous").cast(schemas.RATE).alias("previous"),
        change.alias("change"),
        F.when(F.col("previous") != 0, change.cast("double") / F.col("previous").cast("double")).alias("pct"),
    )


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def as_of(records: DataFrame, rate_documents: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Attach to each record the version current at ``ts_col``: the largest valid_from
    not after it. Adds valid_from, usable (false when there is none) and the rate
    columns (null unless usable).

    Range join done as an equi-join on the hour: each version is listed under every
    hour its validity interval touches, so a record meets only the few versions of
    its own hour. Records after the last version's hour look in that hour.
    """
    t = _timeline(versions(rate_documents))
    last_hour = t.agg(F.max(_hour(F.col("valid_from"))).alias("h")).first()["h"]
    one_micro = F.expr("INTERVAL 1 MICROSECOND")
    span_end = F.coalesce(F.col("valid_to") - one_micro, F.col("valid_from"))
    per_hour = t.select(
        F.explode(F.sequence(_hour(F.col("valid_from")), _hour(span_end))).alias("_h"),
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        F.col("usable").alias("_usable"),
        *[F.col(c).alias(f"_{c}") for c in RATE_COLUMNS],
    )
    side = broadcast_if_small(per_hour)
    if last_hour is None:
        # No version at all: every record is without rates.
        return records.select(
            "*",
            F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(False).alias("usable"),
            *[F.lit(None).cast(schemas.RATE).alias(c) for c in RATE_COLUMNS],
        )
    ts = F.col(ts_col)
    keyed = records.withColumn("_rh", F.least(_hour(ts), F.lit(last_hour)))
    cond = (
        (keyed["_rh"] == side["_h"])
        & (ts >= side["_vf"])
        & (side["_vt"].isNull() | (ts < side["_vt"]))
    )
    joined = keyed.join(side, cond, "left")
    return joined.select(
        *records.columns,
        F.col("_vf").alias("valid_from"),
        F.coalesce(F.col("_usable"), F.lit(False)).alias("usable"),
        *[F.col(f"_{c}").alias(c) for c in RATE_COLUMNS],
    )


def next_usable(records: DataFrame, rate_documents: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Attach to each record the first usable version after ``ts_col``, with the columns
    of :func:`as_of`. A version serves the time since the usable one before it, listed by
    hour as there; records before the first one's hour look in that hour."""
    before = F.lag("valid_from").over(Window.orderBy("valid_from"))
    serving = versions(rate_documents).filter("usable").withColumn("_since", before)
    side = broadcast_if_small(
        serving.select(
            F.explode(F.sequence(_hour(F.coalesce("_since", "valid_from")), _hour(F.col("valid_from")))).alias("_h"), "_since", "valid_from", *RATE_COLUMNS
        )
    )
    first_hour = serving.agg(F.min(_hour(F.col("valid_from")))).first()[0]
    ts = F.col(ts_col)
    keyed = records.withColumn("_rh", F.greatest(_hour(ts), F.lit(first_hour).cast("bigint")))
    serves = (F.col("_rh") == F.col("_h")) & (ts < F.col("valid_from")) & (F.col("_since").isNull() | (ts >= F.col("_since")))
    return keyed.join(side, serves, "left").select(
        *records.columns, "valid_from", F.col("valid_from").isNotNull().alias("usable"), *RATE_COLUMNS
    )


def last_nonzero_rates(rate_documents: DataFrame) -> DataFrame:
    """For each usable version the latest rate of every currency, up to it, that isn't 0
    (null if there was none)."""
    upto = Window.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
    return versions(rate_documents).filter("usable").select(
        "valid_from", *[F.last(F.nullif(F.col(c), F.lit(0)), ignorenulls=True).over(upto).cast(schemas.RATE).alias(c) for c in RATE_COLUMNS]
    )


def with_buyer_rate(records: DataFrame) -> DataFrame:
    """Decoded records with their rates, and ``init_rate``: that of the buyer's currency."""
    rate = lookup(F.col("initiator"), *[F.col(c) for c in RATE_COLUMNS])
    return records.withColumn("init_rate", F.when(F.col("valid") & F.col("usable"), rate))


def rates_as_of(records: DataFrame, rate_documents: DataFrame) -> DataFrame:
    return as_of(records.select("partition", "offset", "timestamp"), rate_documents).select(
        "partition", "offset", "valid_from", "usable", *RATE_COLUMNS
    )


def _outage_runs(rate_documents: DataFrame) -> DataFrame:
    """Each version with ``run_start``: for an unusable version, the valid_from of the
    first version of its run of unusable versions, or null when no usable version
    comes before it (that run is part of the outage from the beginning of time); and
    ``run_end``: the valid_from of the next usable version, or null."""
    t = _timeline(versions(rate_documents)).select("valid_from", "usable")
    w = Window.orderBy("valid_from")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    last_usable_before = F.max(F.when(F.col("usable"), F.col("valid_from"))).over(earlier)
    t = t.withColumn("_last_usable", last_usable_before).withColumn(
        "run_end", F.min(F.when(F.col("usable"), F.col("valid_from"))).over(later)
    )
    # The first unusable version after the last usable one starts the run.
    t = t.withColumn(
        "run_start",
        F.when(
            ~F.col("usable") & F.col("_last_usable").isNotNull(),
            F.min(F.when(~F.col("usable"), F.col("valid_from"))).over(
                Window.partitionBy("_last_usable").orderBy("valid_from")
            ),
        ),
    )
    return t.select("valid_from", "usable", "run_start", "run_end")


def outages(rate_documents: DataFrame) -> DataFrame:
    """Maximal periods with no usable current version, as (start, end): start is null
    for the period before the first usable version, end null when no usable version
    follows."""
    runs = _outage_runs(rate_documents)
    head = runs.agg(F.min(F.when(F.col("usable"), F.col("valid_from"))).alias("end")).select(
        F.lit(None).cast("timestamp").alias("start"), "end"
    )
    rest = runs.filter(F.col("run_start").isNotNull()).select(F.col("run_start").alias("start"), "run_end").groupBy(
        "start"
    ).agg(F.first("run_end").alias("end"))
    return head.unionByName(rest)


def rate_outages(records: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Outages with the number of distinct records whose time falls inside each.

    Each record finds its current version with :func:`as_of`; a record whose version
    is missing or unusable falls in the outage that version's run belongs to.
    """
    runs = broadcast_if_small(_outage_runs(rate_documents).filter(~F.col("usable")).select("valid_from", "run_start"))
    recs = as_of(records.select("partition", "offset", "timestamp"), rate_documents).filter(~F.col("usable"))
    keyed = recs.join(runs, "valid_from", "left").select(F.col("run_start").alias("start"))
    counted = keyed.groupBy("start").agg(F.count("*").alias("records"))
    periods = outages(rate_documents)
    return periods.join(counted, periods["start"].eqNullSafe(counted["start"]), "left").select(
        periods["start"], periods["end"], F.coalesce(counted["records"], F.lit(0)).cast("bigint").alias("records")
    )
