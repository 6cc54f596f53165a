"""Stored-ledger jobs against row-at-a-time versions on the odd and small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from remitledger.plans import ledger_queries as LQ
from remitledger.sources.tables import read_table

import bruteforce as B

NINE = ["advice_number", "sender_mail", "original_sender_mail", "vendor_name", "customer_name",
        "entry_type", "amount_settled", "other_document_number", "invoice_number"]


def merged(rows):
    once = {r["ledger_row_id"]: r for r in rows}.values()
    cur = {}
    for r in once:
        k = (r["extracted_at"], r["run_id"])
        if r["file_id"] not in cur or k > cur[r["file_id"]]:
            cur[r["file_id"]] = k
    best = {}
    for r in once:
        if (r["extracted_at"], r["run_id"]) != cur[r["file_id"]]:
            continue
        k = (r["file_id"], r["row_idx"])
        if k not in best or r["ledger_row_id"] > best[k]["ledger_row_id"]:
            best[k] = r
    return list(best.values())


def dedup_exact(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r["file_id"], r["row_idx"])):
        num = r["invoice_number"] if r["invoice_number"] is not None else r["other_document_number"]
        if num is None:
            out.append(r)
            continue
        k = (r["file_id"], num, r["entry_type"], B.signed_amount(r["amount_settled"]))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def validate(rows):
    by = defaultdict(list)
    for r in rows:
        by[r["file_id"]].append(r)
    out = {}
    for f, rs in by.items():
        amounts = [B.signed_amount(r["amount_settled"]) for r in rs]
        amounts = [a for a in amounts if a is not None]
        if any(r["entry_type"] == "Invoice" and not (r["invoice_number"] or "").strip() for r in rs):
            err = "missing_invoice_number"
        elif len({r["advice_number"] for r in rs if r["advice_number"] is not None}) > 1:
            err = "multiple_advice_numbers"
        elif sum(amounts) < 0:
            err = "negative_total"
        elif not amounts:
            err = "no_amounts"
        else:
            err = None
        out[f] = (err is None, err)
    return out


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _raw(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "ledger_rows").collect()]


def test_merge(spark, folder):
    want = {(r["file_id"], r["row_idx"]): r["ledger_row_id"] for r in merged(_raw(spark, folder))}
    got = {(r.file_id, r.row_idx): r.ledger_row_id for r in LQ.ledger_run_merge(spark, folder).collect()}
    assert got == want


def test_dedup_exact_and_idempotent(spark, folder):
    want = {r["ledger_row_id"] for r in dedup_exact(merged(_raw(spark, folder)))}
    got = {r.ledger_row_id for r in LQ.dedup_exact(spark, folder).collect()}
    assert got == want
    assert {r["ledger_row_id"] for r in dedup_exact([r for r in merged(_raw(spark, folder))
                                                     if r["ledger_row_id"] in want])} == want


def test_most_complete(spark, folder):
    rows = dedup_exact(merged(_raw(spark, folder)))
    best = {}
    out = set()
    for r in rows:
        num = r["invoice_number"] if r["invoice_number"] is not None else r["other_document_number"]
        if num is None:
            out.add(r["ledger_row_id"])
            continue
        k = (r["file_id"], num)
        score = (-sum(r[c] is not None for c in NINE), r["row_idx"])
        if k not in best or score < best[k][0]:
            best[k] = (score, r["ledger_row_id"])
    out |= {v[1] for v in best.values()}
    got = {r.ledger_row_id for r in LQ.dedup_most_complete(spark, folder).collect()}
    assert got == out


def test_validate(spark, folder):
    want = validate(merged(_raw(spark, folder)))
    got = {r.file_id: (r.valid, r.first_error) for r in LQ.validate_ledger(spark, folder).collect()}
    assert got == want


def test_approx_cardinality_bounds(spark, folder):
    exact = defaultdict(set)
    for r in _raw(spark, folder):
        if r["invoice_number"] is not None:
            exact[r["customer_name"]].add(r["invoice_number"])
    got = {r.customer_name: r.n_invoices_est for r in LQ.approx_invoice_cardinality(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        n = len(s)
        assert abs(got[k] - n) <= (1 if n <= 100 else 0.05 * n), (k, n, got[k])
