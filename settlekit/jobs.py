"""Entry points: one job per query, each taking a SparkSession and the folder that holds
the input tables (``<folder>/<table>.parquet``) and returning a DataFrame.

Settlement is the expensive step shared by most reports, so a session keeps the
settlement of each (folder, options) it has computed; the settled tables live as
Parquet in the session's work folder and every report reads them lazily.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from settlekit.config import scratch_path
from settlekit.operators import orders as O
from settlekit.plans import billing, daily, graphs, lines, replay, reports, topic
from settlekit.plans.settle import Settlement, settle
from settlekit.sinks.tables import append_run, entered_runs, write_settlement
from settlekit.sources import commodity as C
from settlekit.sources import ledger as L
from settlekit.sources import rates as R
from settlekit.sources.tables import Inputs, load_inputs

# Settlements by session, so that a new session never meets tables of an ended one.
_SETTLED: WeakKeyDictionary[SparkSession, dict[tuple, Settlement]] = WeakKeyDictionary()
_WRITTEN: WeakKeyDictionary[SparkSession, dict[tuple, tuple[str, dict[str, DataFrame]]]] = WeakKeyDictionary()


def _inputs_as_of(spark: SparkSession, folder: str) -> tuple:
    """The folder and when its tables last changed."""
    conf, path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(conf).listStatus(path)
    return (folder.rstrip("/"), *sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in found))


def settlement(spark: SparkSession, folder: str, *, unknown_commodity: str = "error") -> Settlement:
    """Settlement of the folder's inputs against its ledger and stored totals. Which
    orders are accepted, and what they pay, depends on neither; the variant with
    unknown commodities rejected reuses the same allocation."""
    key, settled = _inputs_as_of(spark, folder), _SETTLED.setdefault(spark, {})
    if key not in settled:
        inp = load_inputs(spark, folder)
        settled[key] = settle(inp.requests, inp.commodity, inp.rate_documents, inp.ledger, inp.opening_totals)
    base = settled[key]
    if unknown_commodity == "error":
        return base
    vkey = key + (unknown_commodity,)
    if vkey not in settled:
        settled[vkey] = base.variant(unknown_commodity=unknown_commodity)
    return settled[vkey]


def written(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that the settlement of ``folder`` was written to, once per session."""
    return _written_runs(spark, folder)[1]


def _written_runs(spark: SparkSession, folder: str) -> tuple[str, dict[str, DataFrame]]:
    key, runs = _inputs_as_of(spark, folder), _WRITTEN.setdefault(spark, {})
    if key not in runs:
        out = scratch_path(spark, "settlement")
        runs[key] = out, write_settlement(settlement(spark, folder), _inputs(spark, folder).requests, out, "1")
    return runs[key]


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return load_inputs(spark, folder)


# Settlement and its outputs


def settle_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of all records, after every table of the run has been written."""
    written(spark, folder)
    return settlement(spark, folder).settle_orders()


def settle_orders_reject_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return settlement(spark, folder, unknown_commodity="reject").settle_orders()


def currency_intake(spark: SparkSession, folder: str) -> DataFrame:
    # Accepted orders and their payments do not depend on the ledger or stored totals.
    return reports.currency_intake(settlement(spark, folder))


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_outcomes(settlement(spark, folder))


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.allocate_stock(settlement(spark, folder))


def first_shortage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_shortage(settlement(spark, folder))


def closing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return settlement(spark, folder).closing_inventory()


def result_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.result_ids(settlement(spark, folder))


def currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, folder)["totals"]


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return settlement(spark, folder).running_totals()


def failed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failed_orders(settlement(spark, folder), _inputs(spark, folder).requests)


def result_sink(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, folder)["results"]


def inventory_sink(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, folder)["catalogue"]


def reply_sink(spark: SparkSession, folder: str) -> DataFrame:
    return written(spark, folder)["replies"]


def replay_outage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Settles orders of an exchange-rate outage again and writes them as the run after the settlement's."""
    inp, (out, _) = _inputs(spark, folder), _written_runs(spark, folder)
    replayed = replay.replay_outage(settlement(spark, folder), inp.rate_documents)
    if "2" not in entered_runs(spark, out):
        write_settlement(replayed, inp.requests, out, "2")
    return replay.replay_outcomes(replayed)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return billing.invoice_lines(settlement(spark, folder))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    return billing.double_charges(settlement(spark, folder))


def undercharged_orders(spark: SparkSession, folder: str) -> DataFrame:
    return billing.undercharged_orders(settlement(spark, folder), _inputs(spark, folder).rate_documents)


def double_charge_impact(spark: SparkSession, folder: str) -> DataFrame:
    return replay.double_charge_impact(settlement(spark, folder))


def mended_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Settles orders with mended messages and writes them as the run after the settlement's,
    in tables of their own, since a replay after an outage may follow the same settlement."""
    inp, out = _inputs(spark, folder), scratch_path(spark, "mended-orders")
    mended = replay.settle_mended(settlement(spark, folder), inp.requests, inp.rate_documents)
    write_settlement(settlement(spark, folder), inp.requests, out, "1")
    write_settlement(mended, inp.requests, out, "2")
    return replay.mended_outcomes(mended)


def daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    return daily.settle_by_day(_inputs(spark, folder), scratch_path(spark, "daily-runs"))


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_movements(settlement(spark, folder))


def currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.currency_exposure(settlement(spark, folder), _inputs(spark, folder).rate_documents)


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return reports.rate_coverage(inp.requests, inp.rate_documents)


def stock_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_audit(settlement(spark, folder))


def commodity_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_sales(settlement(spark, folder))


def sellout_times(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sellout_times(settlement(spark, folder))


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmet_demand(settlement(spark, folder))


def overtaken_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overtaken_orders(settlement(spark, folder))


def user_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_spend(settlement(spark, folder))


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_buyers(settlement(spark, folder))


def user_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_outcome_rates(settlement(spark, folder))


def hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_intake(settlement(spark, folder))


def daily_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_settlement_report(settlement(spark, folder))


def approx_buyers_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_buyers_per_currency(settlement(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_value_percentiles(settlement(spark, folder))


def sampled_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sampled_outcomes(settlement(spark, folder))


# The ledger and stored totals


def last_result_id(spark: SparkSession, folder: str) -> DataFrame:
    return L.last_result_id(_inputs(spark, folder).ledger)


def ledger_id_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return L.ledger_id_anomalies(_inputs(spark, folder).ledger)


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.ledger_summary(_inputs(spark, folder).ledger)


def ledger_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return L.ledger_totals_check(inp.ledger, inp.opening_totals)


# Orders as decoded


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.decode_orders(_inputs(spark, folder).requests)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_lines(_inputs(spark, folder).requests)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    rows = O.quarantine_orders(_inputs(spark, folder).requests)
    return append_run(rows, scratch_path(spark, "review"), "orders", "1")


def sort_items(spark: SparkSession, folder: str) -> DataFrame:
    return O.sort_items(_inputs(spark, folder).requests)


def order_audit_text(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_audit_text(_inputs(spark, folder).requests)


def order_demand(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_demand(_inputs(spark, folder).requests)


def initiator_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return lines.initiator_anomalies(_inputs(spark, folder).requests)


def client_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    return lines.client_clock_skew(_inputs(spark, folder).requests)


def co_ordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.co_ordered_pairs(_inputs(spark, folder).requests)


# The topic as landed


def arrival_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return topic.arrival_sequence(_inputs(spark, folder).requests)


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    return topic.replayed_records(_inputs(spark, folder).requests)


def retried_requests(spark: SparkSession, folder: str) -> DataFrame:
    return topic.retried_requests(_inputs(spark, folder).requests)


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return topic.partition_offsets(_inputs(spark, folder).requests)


def late_requests(spark: SparkSession, folder: str) -> DataFrame:
    return topic.late_requests(_inputs(spark, folder).requests)


def order_extra_fields(spark: SparkSession, folder: str) -> DataFrame:
    return topic.order_extra_fields(_inputs(spark, folder).requests)


# Catalogue and pricing


def commodity_scan(spark: SparkSession, folder: str) -> DataFrame:
    return C.commodity_scan(_inputs(spark, folder).commodity)


def catalogue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    rows = C.catalogue_anomalies(_inputs(spark, folder).commodity)
    return append_run(rows, scratch_path(spark, "review"), "catalogue", "1")


def lines_with_commodity(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.lines_with_commodity(inp.requests, inp.commodity)


def unknown_commodities(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.unknown_commodities(inp.requests, inp.commodity)


def lines_with_rates(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.lines_with_rates(inp.requests, inp.commodity, inp.rate_documents)


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.line_amount(inp.requests, inp.commodity, inp.rate_documents)


def order_union_total(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.order_union_total(inp.requests, inp.commodity, inp.rate_documents)


def convert_payment(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.convert_payment(inp.requests, inp.commodity, inp.rate_documents)


def stock_check(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.stock_check(inp.requests, inp.commodity)


def commodity_demand(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.commodity_demand(inp.requests, inp.commodity)


def cross_currency_orders(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.cross_currency_orders(inp.requests, inp.commodity)


def free_lines(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.free_lines(inp.requests, inp.commodity)


def currency_rate(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return lines.currency_rate(inp.requests, inp.commodity, inp.rate_documents)


def contention_groups(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return graphs.contention_groups(inp.requests, inp.commodity)


# Exchange rates


def rate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_snapshot(_inputs(spark, folder).rate_documents)


def rate_document_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of all versions; unusable documents also go to a review table."""
    append_run(R.unusable_versions(_inputs(spark, folder).rate_documents), scratch_path(spark, "review"), "rate_documents", "1")
    return R.rate_document_check(_inputs(spark, folder).rate_documents)


def rate_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_timeline(_inputs(spark, folder).rate_documents)


def rate_moves(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_moves(_inputs(spark, folder).rate_documents)


def rates_as_of(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return R.rates_as_of(topic.distinct_envelopes(inp.requests), inp.rate_documents)


def rate_outages(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return R.rate_outages(topic.distinct_envelopes(inp.requests), inp.rate_documents)


def approx_top_commodities(spark: SparkSession, folder: str) -> DataFrame:
    return lines.approx_top_commodities(_inputs(spark, folder).requests)


# Streams (each reads the landed topic as a file stream and runs until it is consumed)


def _topic_files(folder: str) -> str:
    # A file stream watches a folder or a glob; the brace glob names exactly the one
    # landed table in the input folder.
    return f"{folder.rstrip('/')}/{{requests.parquet}}"


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from settlekit.config import scratch_path

    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


_STREAMED: WeakKeyDictionary[SparkSession, dict[tuple, object]] = WeakKeyDictionary()


def _settlement_stream(spark: SparkSession, folder: str):
    """The settlement stream run to the end of the landed topic, once per session and
    folder; its committed tables serve the stream queries."""
    from settlekit.streaming.settlement import SettlementStream, request_stream, run_to_end

    key, streamed = _inputs_as_of(spark, folder), _STREAMED.setdefault(spark, {})
    if key in streamed:
        return streamed[key]
    inp = _inputs(spark, folder)
    out, checkpoint = _stream_folders(spark, "settlement-stream")
    partitions = [r[0] for r in inp.requests.select("partition").distinct().collect()]
    stream = SettlementStream(
        spark, out, inp.commodity, inp.rate_documents, inp.ledger, inp.opening_totals, partitions=partitions
    )
    run_to_end(stream, request_stream(spark, _topic_files(folder)), checkpoint)
    streamed[key] = stream
    return stream


def stream_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return _settlement_stream(spark, folder).settled()


def stream_state(spark: SparkSession, folder: str) -> DataFrame:
    return _settlement_stream(spark, folder).state()


def stream_replies(spark: SparkSession, folder: str) -> DataFrame:
    return _settlement_stream(spark, folder).latest_replies()


def stream_intake_windows(spark: SparkSession, folder: str) -> DataFrame:
    return _settlement_stream(spark, folder).intake_windows()


def request_source(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.streaming import monitors
    from settlekit.streaming.settlement import request_stream

    out, checkpoint = _stream_folders(spark, "landed-requests")
    monitors.finish(monitors.land_requests(request_stream(spark, _topic_files(folder)), out, checkpoint))
    return spark.read.parquet(out)


def stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.streaming import monitors
    from settlekit.streaming.settlement import request_stream

    out, checkpoint = _stream_folders(spark, "decoded-stream")
    monitors.finish(monitors.decode_stream(request_stream(spark, _topic_files(folder)), out, checkpoint))
    return spark.read.parquet(f"{out}/orders").select(*O.DECODE_COLUMNS)


def stream_request_rate(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.streaming import monitors
    from settlekit.streaming.settlement import request_stream

    out, checkpoint = _stream_folders(spark, "request-rate")
    monitors.finish(
        monitors.request_rate_stream(request_stream(spark, _topic_files(folder)), out, checkpoint)
    )
    return spark.read.parquet(out)


# Learned views


def rejection_risk(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.plans import models

    return models.rejection_risk(settlement(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.plans import models

    inp = _inputs(spark, folder)
    return models.demand_forecast(inp.requests, inp.commodity)


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    from settlekit.plans import models

    return models.buyer_segments(settlement(spark, folder))
