"""Reply-derived reports, spreadsheets and saved structures against
row-at-a-time versions on the odd and sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from remitledger.plans import corpus_queries as CQ
from remitledger.plans import reply_queries as RQ
from remitledger.sources.tables import read_table

import bruteforce as B

LABELS = ["Payment Advice number", "Sendor mail", "Original sendor mail", "Vendor name (Payee name)",
          "Customer Name as per Payment advice", "Entry type", "Amount settled", "Other document number",
          "Invoice number"]


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def replies_once(spark, folder):
    return list({r.reply_id: r.asDict() for r in read_table(spark, folder, "model_replies").collect()}.values())


def chosen_entries(replies):
    best = {}
    for r in replies:
        if r["stage"] != "extract":
            continue
        shape, header, entries = B.structure(r["reply"])
        if shape == "none":
            continue
        k = (r["file_id"], r["run_id"])
        if k not in best or (r["attempt"], r["reply_id"]) < best[k][0]:
            best[k] = ((r["attempt"], r["reply_id"]), header, entries)
    return best


def replay_rows(replies):
    kept = B.replay(replies)
    out = defaultdict(list)
    for (f, run, b), r in sorted(kept.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[0][2] if kv[0][2] is not None else -1)):
        for item in B.unwrap(r["reply"]):
            if isinstance(item, dict):
                out[(f, run)].append({k: B.render(item.get(k)) for k in LABELS})
    return out


def test_parse_invoice_list(spark, folder):
    want = {}
    for r in replies_once(spark, folder):
        if r["error"] is not None or r["reply"] is None:
            continue
        ok, v = B.loads(r["reply"])
        if not ok or not isinstance(v, dict):
            continue
        if isinstance(v.get("invoices"), list):
            items = v["invoices"]
        else:
            items = next((x for x in v.values() if isinstance(x, list) and x), [v])
        for i, it in enumerate(items):
            if isinstance(it, dict):
                want[(r["reply_id"], i)] = {k: B.render(x) for k, x in it.items()}
    got = {(r.reply_id, r.item_idx): r.fields for r in RQ.parse_invoice_list(spark, folder).collect()}
    assert got == want


def test_resolve_payment(spark, folder):
    want = {}
    for (f, run), (_, header, _) in chosen_entries(replies_once(spark, folder)).items():
        h = {k: B.render(v) for k, v in header.items()}
        utr = next((h.get(k) for k in ("payment_utr", "payment_number", "payment_advice_number")
                    if h.get(k) not in (None, "")), None)
        amount = B.clean_payment_amount(h.get("payment_amount"))
        want[(f, run)] = (utr, amount, utr is not None or (amount is not None and amount != 0))
    got = {(r.file_id, r.run_id): (r.utr, r.amount, r.has_payment_info) for r in RQ.resolve_payment(spark, folder).collect()}
    assert got == want


def test_audit_batches(spark, folder):
    replies = replies_once(spark, folder)
    want = {}
    for k, r in B.replay(replies).items():
        items = B.unwrap(r["reply"])
        n, s = len(items), r["n_sent"]
        receipt = any(isinstance(i, dict) and isinstance(i.get("Entry type"), str)
                      and i["Entry type"].strip().lower() == "bank receipt" for i in items)
        want[k] = (s, n, s is not None and n < s, s is not None and n < s - 1, s is not None and n > s + 1, receipt)
    got = {(r.file_id, r.run_id, r.batch_no): (r.n_sent, r.n_rows, r.short, r.very_short, r.split, r.has_bank_receipt)
           for r in RQ.audit_batches(spark, folder).collect()}
    assert got == want


def test_missing_identifiers_and_serials(spark, folder):
    replies = replies_once(spark, folder)
    entries = {k: [{kk: B.render(vv) for kk, vv in e.items()} for e in v[2] if isinstance(e, dict)]
               for k, v in chosen_entries(replies).items()}
    ledger = replay_rows(replies)
    want_ids, want_serials = set(), set()
    for k, es in entries.items():
        if not es:
            continue
        rows = ledger.get(k, [])
        if len(rows) >= len(es):
            continue
        if rows:
            field = next((f for f in ["Sr No.", "Sr.No", "Line", "Doc No", "Invoice Number", "Document"]
                          if any(f in e for e in es)), None)
            if field:
                nums = {(x or "").strip() for r in rows for x in (r["Invoice number"], r["Other document number"])
                        if x is not None}
                for e in es:
                    v = e.get(field)
                    if v is not None and v.strip() and v.strip() not in nums:
                        want_ids.add((k[0], k[1], field, v.strip()))
        first = es[0]
        key = next((x for x in first if x.lower() in ("sr no.", "sr.no", "sno", "s.no", "#", "row", "line")), None)
        if key:
            inv = {r["Invoice number"] for r in rows}
            for e in es:
                v = e.get(key)
                if v is not None and v not in inv:
                    want_serials.add((k[0], k[1], v))
    got_ids = {tuple(r) for r in RQ.missing_identifiers(spark, folder).collect()}
    got_serials = {tuple(r) for r in RQ.missing_serials(spark, folder).collect()}
    assert got_ids == want_ids
    assert got_serials == want_serials


def test_sheet_lines_and_text(spark, folder):
    aliases = {r.heading.strip().lower(): r.field for r in read_table(spark, folder, "heading_aliases").collect()}
    rows = list({r.sheet_row_id: r for r in read_table(spark, folder, "sheet_rows").collect()}.values())
    want = {}
    for r in rows:
        vals = {}
        for c in r.cells:
            f = aliases.get((c.heading or "").strip().lower())
            if f and f not in vals:
                v = (c.value or "").strip()
                vals[f] = v or None
        if not (vals.get("doc_number") or vals.get("amount")):
            continue
        if (vals.get("serial") or "").lower() == "total":
            continue
        d = None
        for fmt in ("%d/%m/%Y", "%Y-%m-%d"):
            try:
                d = dt.datetime.strptime(vals.get("doc_date") or "", fmt).date()
                break
            except ValueError:
                pass
        if vals.get("doc_date") and d is not None and fmt == "%d/%m/%Y" and len(vals["doc_date"]) != 10:
            d = None
        want[(r.file_id, r.row_no)] = (vals.get("serial"), vals.get("doc_number"), d, vals.get("description"),
                                        B.signed_amount(vals.get("amount")))
    got = {(r.file_id, r.row_no): (r.serial, r.doc_number, r.doc_date, r.description, r.amount)
           for r in CQ.sheet_advice_lines(spark, folder).collect()}
    assert got == want
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file_id].append(r)
    text_want = {}
    for f, rs in by_file.items():
        rs.sort(key=lambda r: (r.row_no, r.sheet_row_id))
        head = " | ".join(c.heading or "" for c in rs[0].cells)
        text_want[f] = "\n".join([head] + [" | ".join(c.value or "" for c in r.cells) for r in rs])
    assert {r.file_id: r.text for r in CQ.table_to_text(spark, folder).collect()} == text_want


def test_structure_reload(spark, folder):
    want = {}
    for r in read_table(spark, folder, "saved_structures").collect():
        ok, v = B.loads(r.body)
        if not ok:
            want[r.structure_id] = (False, False, None, None, None)
            continue
        is_obj = isinstance(v, dict)
        td = v.get("table_data") if is_obj else None
        has_table = isinstance(td, dict)
        fe = td.get("financial_entries") if has_table else None
        n = len(fe) if isinstance(fe, list) else 0
        md = v.get("metadata") if is_obj else None
        adv = B.render(md.get("payment_advice_no")) if isinstance(md, dict) else None
        et = v.get("extraction_time") if is_obj else None
        et = float(et) if isinstance(et, (int, float)) and not isinstance(et, bool) else None
        want[r.structure_id] = (True, has_table, n, adv, et)
    got = {r.structure_id: (r.valid_json, r.has_table, r.n_entries, r.advice_no, r.extraction_time)
           for r in CQ.structure_reload(spark, folder).collect()}
    assert got == want


def test_replayed_ledger_rows(spark, folder):
    replies = replies_once(spark, folder)
    want = {}
    for (f, run), rows in replay_rows(replies).items():
        for i, row in enumerate(rows):
            amt = B.signed_amount(row["Amount settled"])
            want[(f, run, i)] = (row["Invoice number"], row["Entry type"], amt,
                                 row["Entry type"] == "BDPO" and amt is not None and amt > 0)
    got = {(r.file_id, r.run_id, r.row_idx): (r.invoice_number, r.entry_type, r.amount_settled, r.is_payment_row)
           for r in RQ.reply_ledger_replay(spark, folder).collect()}
    assert got == want
