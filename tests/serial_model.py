"""A plain-Python, one-record-at-a-time model of order settlement, used as a test oracle.

It follows the settlement rules literally (decode, rate version as of arrival, lines in
numeric id order, first failing line, all-or-nothing stock, consecutive result ids) and
shares no code with the Spark implementation.
"""

from __future__ import annotations

import bisect
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, getcontext

INTEGER = re.compile(r"^[+-]?[0-9]+\Z")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")
CODES = ("RMB", "USD", "JPY", "EUR")
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
getcontext().prec = 80


def _int_text(v, lo_hi):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        text = str(v)
    elif isinstance(v, str):
        text = v
    else:
        return None
    if not INTEGER.match(text):
        return None
    n = int(text)
    if not lo_hi[0] <= n <= lo_hi[1]:
        return None
    return text, n


def _text_or_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return None


def decode(value):
    """(valid, user_id, initiator, time, items[(id_text, commodity_id, number)])."""
    if value is None:
        return (False, None, None, None, None)
    try:
        o = json.loads(value)
    except (ValueError, RecursionError):
        return (False, None, None, None, None)
    if not isinstance(o, dict):
        return (False, None, None, None, None)
    user_id = _text_or_number(o.get("user_id"))
    initiator = _text_or_number(o.get("initiator"))
    t = _int_text(o.get("time"), INT64)
    items = o.get("items")
    if user_id is None or initiator is None or t is None or not isinstance(items, list):
        return (False, None, None, None, None)
    out = []
    for e in items:
        if not isinstance(e, dict):
            return (False, None, None, None, None)
        i = _int_text(e.get("id"), INT32)
        n = _int_text(e.get("number"), INT32)
        if i is None or n is None:
            return (False, None, None, None, None)
        out.append((i[0], i[1], n[1]))
    return (True, user_id, initiator, t[1], out)


def rate_value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        return Decimal(v.strip()).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return None


def parse_rates(document):
    """The four rates of a usable document, else None."""
    if document is None:
        return None
    try:
        o = json.loads(document)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    out = {}
    for c in CODES:
        v = rate_value(o.get(c))
        if v is None:
            return None
        out[c] = v
    return out


def lookup(code, rates):
    if code == "CNY":
        code = "RMB"
    return rates.get(code, Decimal(0)) if code in CODES else Decimal(0)


def half_away(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def leading_int(text):
    m = re.match(r"^\s*([+-]?[0-9]+)", text or "")
    return int(m.group(1)) if m else 0


def settle(requests, commodity, rate_documents, ledger_ids=(), opening=None, unknown="error"):
    """requests: iterable of dicts with key, value, partition, offset, timestamp.
    commodity: dict id -> (price Decimal|None, currency, inventory|None).
    rate_documents: iterable of (valid_from, document).
    Returns (outcomes by (partition, offset), stock, totals)."""
    seen = {}
    for r in requests:
        seen.setdefault((r["partition"], r["offset"]), r)
    order = sorted(seen.values(), key=lambda r: (r["offset"], r["partition"]))
    versions = {}
    for vf, doc in rate_documents:
        versions.setdefault(vf, doc)
    vkeys = sorted(versions)
    vrates = [parse_rates(versions[k]) for k in vkeys]
    stock = {cid: (inv if inv is not None else 0) for cid, (_, _, inv) in commodity.items()}
    last = max([leading_int(i) for i in ledger_ids], default=0)
    totals = {}
    if opening:
        for code, amount in opening.items():
            try:
                totals[code] = half_away(Decimal(amount)) if amount is not None else Decimal("0.00")
            except InvalidOperation:
                totals[code] = Decimal("0.00")
    out = {}
    for r in order:
        key = (r["partition"], r["offset"])
        valid, user_id, initiator, _, items = decode(r["value"])
        res = dict(rid=r["key"], user_id=user_id, initiator=initiator, timestamp=r["timestamp"])

        def error(reason):
            res.update(status="error", reason=reason, result_id=None, paid=None, reply="-1")

        if not valid:
            error("malformed")
        elif any(n < 0 for _, _, n in items):
            error("invalid_quantity")
        else:
            i = bisect.bisect_right(vkeys, r["timestamp"]) - 1
            rates = vrates[i] if i >= 0 else None
            if rates is None:
                error("rates_unavailable")
            else:
                lines = sorted(enumerate(items), key=lambda p: (p[1][1], p[0]))
                taken = {}
                failed = None
                amount = Decimal(0)
                for _, (_, cid, n) in lines:
                    if cid not in commodity:
                        failed = "unknown_commodity"
                        break
                    left = stock[cid] - taken.get(cid, 0)
                    if n > left:
                        failed = "insufficient_stock"
                        break
                    taken[cid] = taken.get(cid, 0) + n
                    price, currency, _ = commodity[cid]
                    amount += n * (price if price is not None else Decimal(0)) * lookup(currency, rates)
                init_rate = lookup(initiator, rates)
                if failed == "unknown_commodity" and unknown == "error":
                    error("unknown_commodity")
                elif failed is not None:
                    last += 1
                    res.update(status="rejected", reason=failed, result_id=last, paid=Decimal("0.00"), reply=str(last))
                elif init_rate == 0:
                    error("unknown_initiator")
                else:
                    for cid, n in taken.items():
                        stock[cid] -= n
                    paid = half_away(amount / init_rate)
                    last += 1
                    res.update(status="accepted", reason=None, result_id=last, paid=paid, reply=str(last))
                    totals[initiator] = totals.get(initiator, Decimal("0.00")) + paid
        out[key] = res
    return out, stock, totals
