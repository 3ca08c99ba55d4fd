"""Settlement of a set of order records: outcome, result id, payment and reply for each,
with the closing stock, per-currency totals and quarantined errors.

The plan, in Spark terms::

    requests -> decode (narrow) -> drop landed copies (shuffle by seq)
             -> rate version as of arrival (broadcast hour-bucketed join)
             -> lines in numeric id order (posexplode) -> catalogue (join by id)
             -> per-order flags and union total (aggregate by seq)
             -> allocation rounds (allocation.allocate)
             -> first failing line of each order not accepted (allocation.first_failures)
             -> outcome rules (verdicts looked up as packed marks) -> gap-free result ids (prefix.running_sum)
             -> results | inventory | totals | replies | errors

The outcome rules, first match wins: (1) unreadable -> error malformed; (2) a negative
quantity -> error invalid_quantity; (3) no usable rate version -> error
rates_unavailable; (4, 5) the first failing line in numeric id order: an unknown
commodity -> error unknown_commodity, a shortage -> rejected insufficient_stock;
(6) the buyer's currency has rate 0 -> error unknown_initiator; (7) accepted.
Accepted and rejected records take consecutive result ids; only accepted ones take
stock and add to totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit import schemas
from settlekit.config import broadcast_if_small, cut_lineage
from settlekit.functions import money
from settlekit.operators import orders as O
from settlekit.operators.allocation import allocate, first_failures
from settlekit.operators.marks import marked, pack, pack_set
from settlekit.operators.prefix import SEQ_BUCKET, running_sum
from settlekit.sources import rates as R
from settlekit.sources.commodity import commodity_scan
from settlekit.sources.ledger import last_result_id, opening_amounts

ERROR_REASONS = (
    schemas.MALFORMED,
    schemas.INVALID_QUANTITY,
    schemas.RATES_UNAVAILABLE,
    schemas.UNKNOWN_COMMODITY,
    schemas.UNKNOWN_INITIATOR,
)

OUTCOME_COLUMNS = ["partition", "offset", "rid", "status", "reason", "result_id", "paid", "reply"]


@dataclass
class Settlement:
    """All outputs of one settlement run.

    ``outcomes`` has one row per distinct record: seq, partition, offset, rid,
    timestamp, user_id, initiator, status, reason, result_id, paid, reply.
    ``lines`` holds the sorted lines of every order that reached the stock check, with
    commodity, rate and amount; ``accepted_demand`` the units each accepted order took
    per commodity; ``failures`` the first failing line of each order not accepted.
    """

    cand: DataFrame
    verdicts: DataFrame
    records: DataFrame
    lines: DataFrame
    accepted_demand: DataFrame
    failures: DataFrame
    outcomes: DataFrame
    catalogue: DataFrame
    last_id: int
    opening_totals: DataFrame | None

    def variant(self, *, unknown_commodity: str = "error", last_id: int | None = None) -> "Settlement":
        """The same allocation with other outcome options: neither the handling of an
        unknown commodity nor the first result id changes which orders take stock."""
        lid = self.last_id if last_id is None else last_id
        outcomes = decide_outcomes(
            self.records, self.cand, self.verdicts, self.failures, lid, unknown_commodity
        )
        return replace(self, outcomes=outcomes, last_id=lid)

    def settle_orders(self) -> DataFrame:
        return self.outcomes.select(*OUTCOME_COLUMNS)

    def results(self) -> DataFrame:
        """New result rows (accepted and rejected records), after the existing ledger."""
        return self.outcomes.filter(F.col("result_id").isNotNull()).select(
            F.col("result_id").cast("string").alias("id"),
            "user_id",
            "initiator",
            F.when(F.col("status") == schemas.ACCEPTED, 1).otherwise(0).cast("int").alias("success"),
            "paid",
            "partition",
            "offset",
            "rid",
            "reason",
        )

    def taken(self) -> DataFrame:
        """Units taken per commodity by accepted orders."""
        return self.accepted_demand.groupBy("commodity_id").agg(F.sum("demand").alias("taken"))

    def inventory(self) -> DataFrame:
        """The catalogue after settlement: commodities that lost stock carry the new
        level (null opening stock read as 0); the rest are unchanged, nulls included.
        ``changed`` marks the updated rows."""
        t = self.taken()
        joined = self.catalogue.join(t, self.catalogue["id"] == t["commodity_id"], "left")
        changed = F.coalesce(F.col("taken"), F.lit(0)) > 0
        return joined.select(
            "id",
            "price",
            "currency",
            F.when(changed, F.coalesce(F.col("inventory"), F.lit(0)) - F.col("taken"))
            .otherwise(F.col("inventory"))
            .cast("bigint")
            .alias("inventory"),
            changed.alias("changed"),
        )

    def closing_inventory(self) -> DataFrame:
        """Every commodity row with opening stock (null as 0) minus accepted demand."""
        t = self.taken()
        joined = self.catalogue.join(t, self.catalogue["id"] == t["commodity_id"], "left")
        return joined.select(
            "id",
            "price",
            "currency",
            (F.coalesce(F.col("inventory"), F.lit(0)) - F.coalesce(F.col("taken"), F.lit(0)))
            .cast("bigint")
            .alias("inventory"),
        )

    def accepted(self) -> DataFrame:
        return self.outcomes.filter(F.col("status") == schemas.ACCEPTED)

    def totals(self) -> DataFrame:
        """Closing total per exact buyer currency code: stored opening amount plus the
        accepted payments of this run."""
        paid = self.accepted().groupBy("initiator").agg(F.sum("paid").alias("_paid"))
        if self.opening_totals is None:
            return paid.select("initiator", F.col("_paid").cast(schemas.TOTAL).alias("total"))
        opening = opening_amounts(self.opening_totals)
        both = opening.join(paid, "initiator", "full_outer")
        return both.select(
            "initiator",
            (
                F.coalesce(F.col("opening"), F.lit(0).cast(schemas.TOTAL))
                + F.coalesce(F.col("_paid"), F.lit(0).cast(schemas.TOTAL))
            )
            .cast(schemas.TOTAL)
            .alias("total"),
        )

    def running_totals(self, bucket_width: int = SEQ_BUCKET) -> DataFrame:
        """The stored total of each accepted order's currency right after it."""
        acc = self.accepted().select("seq", "partition", "offset", "initiator", "paid")
        run = running_sum(acc, ["initiator"], "seq", "paid", "_run", bucket_width=bucket_width)
        if self.opening_totals is not None:
            opening = broadcast_if_small(opening_amounts(self.opening_totals))
            run = run.join(opening, "initiator", "left")
        else:
            run = run.withColumn("opening", F.lit(None).cast(schemas.TOTAL))
        return run.select(
            "partition",
            "offset",
            "initiator",
            "paid",
            (F.coalesce(F.col("opening"), F.lit(0).cast(schemas.TOTAL)) + F.col("_run")).cast(schemas.TOTAL).alias(
                "total"
            ),
        )

    def replies(self) -> DataFrame:
        """One reply per request id: that of its latest record in processing order."""
        return (
            self.outcomes.filter(F.col("rid").isNotNull())
            .groupBy("rid")
            .agg(F.max_by("reply", "seq").alias("reply"))
        )

    def errors(self, requests: DataFrame) -> DataFrame:
        """Records that received the failure reply, with reason and raw message."""
        bad = self.outcomes.filter(F.col("status") == schemas.ERROR).select("seq", "partition", "offset", "rid", "reason")
        return O.with_raw_value(bad, requests)


def _outcome(status: str, reason: str | None):
    return F.struct(F.lit(status).alias("status"), F.lit(reason).cast("string").alias("reason"))


def _catalogue_side(commodity: DataFrame) -> DataFrame:
    scan = commodity_scan(commodity).select(
        F.col("id").alias("commodity_id"),
        F.col("price").alias("_price"),
        F.col("currency").alias("_currency"),
        F.col("inventory").alias("_opening"),
    )
    return broadcast_if_small(scan)


def prepare_records(
    requests: DataFrame, rate_documents: DataFrame, topic_partitions: int = schemas.TOPIC_PARTITIONS
) -> DataFrame:
    """Distinct decoded records with their rate version and the buyer's rate."""
    return R.with_buyer_rate(R.as_of(O.decoded_records(requests, topic_partitions), rate_documents))


def _wanted(items: Column) -> Column:
    """For each of an order's sorted items, the units that all items of its commodity want
    together, or null where such an item comes before it."""
    ids = F.transform(items, lambda x: x["commodity_id"])
    together = lambda x: F.aggregate(
        F.filter(items, lambda y: y["commodity_id"] == x["commodity_id"]), F.lit(0).cast("bigint"), lambda total, y: total + y["number"]
    )
    return F.when(F.size(F.array_distinct(ids)) == F.size(ids), F.transform(items, lambda x: x["number"].cast("bigint"))).otherwise(
        F.transform(items, lambda x, i: F.when(F.array_position(ids, x["commodity_id"]) == i + 1, together(x)))
    )


def price_lines(candidates: DataFrame, commodity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sorted lines of the candidate orders joined to the catalogue and priced.

    Columns: seq, pos, commodity_id, number, wanted, found, price, currency, opening,
    price_rate, amount, init_rate, and those of the orders named in ``by``. The first line of
    each commodity in an order has in ``wanted`` what all its lines want of it, the others null.
    """
    ordered = candidates.select(*by, "seq", "init_rate", *R.RATE_COLUMNS, O.sorted_items(F.col("items")).alias("items"))
    exploded = ordered.select(
        *by,
        "seq",
        "init_rate",
        *R.RATE_COLUMNS,
        F.posexplode(F.arrays_zip(F.col("items").alias("item"), _wanted(F.col("items")).alias("wanted"))).alias("pos", "_line"),
    ).select(
        *by,
        "seq",
        "init_rate",
        *R.RATE_COLUMNS,
        F.col("pos").cast("int").alias("pos"),
        F.col("_line.item.commodity_id").alias("commodity_id"),
        F.col("_line.item.number").alias("number"),
        F.col("_line.wanted").alias("wanted"),
    )
    side = _catalogue_side(commodity)
    joined = exploded.join(side, "commodity_id", "left").withColumn("found", F.col("_opening").isNotNull())
    price_rate = F.when(F.col("found"), R.lookup(F.col("_currency"), *[F.col(c) for c in R.RATE_COLUMNS]))
    return joined.select(
        *by,
        "seq",
        "pos",
        "commodity_id",
        "number",
        "wanted",
        "found",
        F.col("_price").alias("price"),
        F.col("_currency").alias("currency"),
        F.col("_opening").alias("opening"),
        price_rate.alias("price_rate"),
        F.when(F.col("found"), money.line_amount(F.col("number"), F.col("_price"), price_rate)).alias("amount"),
        "init_rate",
    )


def decide_outcomes(
    records: DataFrame,
    cand: DataFrame,
    verdicts: DataFrame,
    failures: DataFrame,
    last_id: int,
    unknown_commodity: str = "error",
    bucket_width: int = SEQ_BUCKET,
) -> DataFrame:
    """Apply the outcome rules to decided orders: status, reason, payment, result id
    (consecutive from ``last_id + 1`` over accepted and rejected records) and reply."""
    if unknown_commodity not in ("error", "reject"):
        raise ValueError("unknown_commodity must be 'error' or 'reject'")
    ends = verdicts.filter("accepted").select("seq", F.lit(schemas.ACCEPTED).alias("mark")).unionByName(
        failures.select("seq", F.col("kind").alias("mark"))
    )
    ends = pack(ends, schemas.ACCEPTED, schemas.UNKNOWN_COMMODITY, schemas.INSUFFICIENT_STOCK)
    unknown_status = schemas.ERROR if unknown_commodity == "error" else schemas.REJECTED
    status_reason = (
        F.when(~F.col("valid"), _outcome(schemas.ERROR, schemas.MALFORMED))
        .when(F.col("negative"), _outcome(schemas.ERROR, schemas.INVALID_QUANTITY))
        .when(~F.col("usable"), _outcome(schemas.ERROR, schemas.RATES_UNAVAILABLE))
        .when(F.col(schemas.ACCEPTED), _outcome(schemas.ACCEPTED, None))
        .when(F.col(schemas.UNKNOWN_COMMODITY), _outcome(unknown_status, schemas.UNKNOWN_COMMODITY))
        .when(F.col(schemas.INSUFFICIENT_STOCK), _outcome(schemas.REJECTED, schemas.INSUFFICIENT_STOCK))
        .when(F.col("init_rate") == 0, _outcome(schemas.ERROR, schemas.UNKNOWN_INITIATOR))
        .otherwise(F.raise_error(F.lit("settlement left an order undecided")).cast("struct<status:string,reason:string>"))
    )
    judged = marked(records, ends).withColumn("_sr", status_reason).select(
        "seq",
        "partition",
        "offset",
        "rid",
        "timestamp",
        "user_id",
        "initiator",
        F.col("_sr.status").alias("status"),
        F.col("_sr.reason").alias("reason"),
        (F.col("_sr.status") != schemas.ERROR).cast("bigint").alias("_issued"),
    )
    # Payments travel as rows of their own next to their records, which therefore move only once.
    payments = marked(cand.select("seq", "init_rate", "union_total"), ends).filter(schemas.ACCEPTED).select(
        "seq", F.lit(0).cast("bigint").alias("_issued"), money.convert(F.col("union_total"), F.col("init_rate")).alias("_payment")
    )
    numbered = running_sum(
        judged.unionByName(payments, allowMissingColumns=True), [], "seq", "_issued", "_rank", bucket_width=bucket_width, keep_bucket=True
    )
    numbered = numbered.withColumn("_paid", F.max("_payment").over(Window.partitionBy("_b", "seq"))).filter(F.col("status").isNotNull())
    numbered = numbered.withColumn("result_id", F.when(F.col("_issued") == 1, F.col("_rank") + F.lit(last_id)))
    outcomes = numbered.select(
        "seq",
        "partition",
        "offset",
        "rid",
        "timestamp",
        "user_id",
        "initiator",
        "status",
        "reason",
        F.col("result_id").cast("bigint").alias("result_id"),
        F.when(F.col("status") == schemas.ACCEPTED, F.col("_paid"))
        .when(F.col("status") == schemas.REJECTED, F.lit(0).cast(schemas.PAID))
        .cast(schemas.PAID)
        .alias("paid"),
        F.when(F.col("result_id").isNotNull(), F.col("result_id").cast("string")).otherwise(F.lit("-1")).alias("reply"),
    )
    return cut_lineage(outcomes, "outcomes")


def settle(
    requests: DataFrame,
    commodity: DataFrame,
    rate_documents: DataFrame,
    ledger: DataFrame | None = None,
    opening_totals: DataFrame | None = None,
    *,
    last_id: int | None = None,
    unknown_commodity: str = "error",
    topic_partitions: int = schemas.TOPIC_PARTITIONS,
    bucket_width: int = SEQ_BUCKET,
    hot_rows: int | None = None,
    finish_rows: int | None = None,
) -> Settlement:
    """Settle every record of ``requests`` as one-at-a-time processing in ascending
    offset, then partition, would.

    ``ledger`` supplies the last result id (ids continue above it) unless ``last_id``
    is given; ``opening_totals`` the stored per-currency totals. With
    ``unknown_commodity="reject"`` an order whose first failing line names an unknown
    commodity is rejected (and takes a result id) instead of failing. ``hot_rows``
    overrides the row count above which a commodity's running sums are split into
    seq buckets (``bucket_width`` wide), ``finish_rows`` the one below which the last
    undecided orders are served in one task.
    """
    if unknown_commodity not in ("error", "reject"):
        raise ValueError("unknown_commodity must be 'error' or 'reject'")
    if last_id is None:
        last_id = 0 if ledger is None else int(last_result_id(ledger).first()["last_id"])

    records = cut_lineage(prepare_records(requests, rate_documents, topic_partitions))
    return settle_records(
        records, commodity, last_id, opening_totals, unknown_commodity=unknown_commodity, bucket_width=bucket_width,
        hot_rows=hot_rows, finish_rows=finish_rows,
    )


def settle_records(
    records: DataFrame,
    commodity: DataFrame,
    last_id: int,
    opening_totals: DataFrame | None = None,
    *,
    unknown_commodity: str = "error",
    bucket_width: int = SEQ_BUCKET,
    hot_rows: int | None = None,
    finish_rows: int | None = None,
) -> Settlement:
    """:func:`settle` for decoded records that already carry their exchange rates (see
    :func:`prepare_records`)."""
    return settle_priced(
        records, price_records(records, commodity), commodity, last_id, opening_totals, unknown_commodity=unknown_commodity,
        bucket_width=bucket_width, hot_rows=hot_rows, finish_rows=finish_rows,
    )


@dataclass
class Priced:
    """Orders that reach the stock check: what settlement needs of them whatever stock is left.

    ``lines`` as of :func:`price_lines`; ``cand`` one row per order with its total."""

    lines: DataFrame
    cand: DataFrame

    def part(self, condition: Column, stock: DataFrame) -> "Priced":
        """The orders that meet ``condition``, with the stock left as their lines' opening."""
        lines, cand = self.lines.filter(condition), self.cand.filter(condition)
        return Priced(lines.drop("opening").join(stock.withColumnRenamed("stock", "opening"), "commodity_id", "left"), cand)


def price_records(records: DataFrame, commodity: DataFrame, by: Sequence[str] = ()) -> Priced:
    """Prices orders once, also for several runs: ``by`` names columns of ``records`` that tell them apart."""
    candidates = records.filter(F.col("valid") & ~F.col("negative") & F.col("usable"))
    lines = cut_lineage(price_lines(candidates, commodity, by), "lines", by)

    per_line = lines.select(*by, "seq", "init_rate", (~F.col("found")).alias("_unknown"), "amount")
    without_lines = candidates.filter(F.size("items") == 0).select(*by, "seq", "init_rate", F.lit(False).alias("_unknown"))
    cand = per_line.unionByName(without_lines, allowMissingColumns=True).groupBy(*by, "seq").agg(
        F.max("init_rate").alias("init_rate"),
        F.max("_unknown").alias("has_unknown"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(schemas.AMOUNT)).cast(schemas.AMOUNT).alias("union_total"),
    )
    return Priced(lines, cut_lineage(cand, "candidates", by))


def _demand(lines: DataFrame) -> DataFrame:
    """(seq, commodity_id, demand): units that each order wants of each commodity."""
    return lines.filter(F.col("wanted").isNotNull()).select("seq", "commodity_id", F.col("wanted").alias("demand"))


def opening_stock(commodity: DataFrame) -> DataFrame:
    """(commodity_id, stock) of every commodity."""
    stock = commodity_scan(commodity).select(F.col("id").alias("commodity_id"), F.col("inventory").alias("stock"))
    return stock.dropDuplicates(["commodity_id"])


def settle_priced(
    records: DataFrame,
    priced: Priced,
    commodity: DataFrame,
    last_id: int,
    opening_totals: DataFrame | None = None,
    *,
    unknown_commodity: str = "error",
    bucket_width: int = SEQ_BUCKET,
    hot_rows: int | None = None,
    finish_rows: int | None = None,
) -> Settlement:
    """:func:`settle_records` for orders that are already priced."""
    lines, cand, stock = priced.lines, priced.cand, opening_stock(commodity)
    # These fail even if there is stock, and take none.
    fails = F.col("has_unknown") | (F.col("init_rate") == 0)
    competing = marked(_demand(lines), pack_set(cand.filter(fails), "fails")).filter("not fails").drop("fails")
    extra = {k: v for k, v in (("hot_rows", hot_rows), ("finish_rows", finish_rows)) if v is not None}
    verdicts = allocate(cand.filter(~fails).select("seq"), competing, stock, bucket_width, **extra)
    accepted = pack_set(verdicts.filter("accepted"), "accepted")
    accepted_demand = marked(_demand(lines), accepted).filter("accepted").drop("accepted")
    examined = marked(lines, accepted).filter("not accepted").select("seq", "pos", "commodity_id", "number", "found", "opening")
    split = {} if hot_rows is None else {"hot_rows": hot_rows}
    failures = cut_lineage(first_failures(examined, accepted_demand, bucket_width, **split), "failures")

    outcomes = decide_outcomes(records, cand, verdicts, failures, last_id, unknown_commodity, bucket_width)
    return Settlement(
        cand=cand,
        verdicts=verdicts,
        records=records,
        lines=lines,
        accepted_demand=accepted_demand,
        failures=failures,
        outcomes=outcomes,
        catalogue=commodity,
        last_id=last_id,
        opening_totals=opening_totals,
    )
