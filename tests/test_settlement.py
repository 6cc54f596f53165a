"""Queries over several sources against plain Python, on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest

from remitledger.operators import merge as M
from remitledger.plans import advice_queries as AQ
from remitledger.plans import settlement_queries as SQ
from remitledger.schemas import LEDGER_ROWS
from remitledger.sources.tables import read_table
from remitledger.streaming import jobs as SJ

import bruteforce as B
from plain_tables import Tables, by_file, day, found, line, summed


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}")


def corpus(t: Tables) -> list[dict]:
    info = {f["file_id"]: f for f in t.files}
    out = [r | {"source": "pdf"} for r in t.rules]
    for s in t.sheets:
        kind, number = B.entry_type(s["doc_number"], s["description"]), s["doc_number"] or s["serial"]
        out.append({"file_id": s["file_id"], "source": "sheet", "entry_type": kind, "amount_settled": s["amount"], "is_payment_row": False,
                    "invoice_number": number if kind == "Invoice" else None, "other_document_number": None if kind == "Invoice" else number,
                    "sender_mail": info.get(s["file_id"], {}).get("mailbox")})
    first = {}
    for f in sorted({r["file_id"] for r in out} & info.keys(), key=lambda f: (info[f]["received_at"], f)):
        first.setdefault(info[f]["content_sha1"] or f, f)
    return [r for r in out if r["file_id"] not in info or first[info[r["file_id"]]["content_sha1"] or r["file_id"]] == r["file_id"]]


def test_corpus_settlement_ledger(spark, tables):
    columns = "file_id", "source", "entry_type", "amount_settled", "invoice_number", "other_document_number", "sender_mail", "is_payment_row"
    ledger = SQ.corpus_settlement_ledger(spark, tables.root)
    assert found(ledger, *columns) == Counter(tuple(r[c] for c in columns) for r in corpus(tables))
    assert max(found(ledger, "file_id", "source", "row_idx").values()) == 1


def test_invoice_settlement(spark, tables):
    mailbox = {f["file_id"]: f["mailbox"].lower() for f in tables.files}
    groups = defaultdict(list)
    for r in corpus(tables):
        other = r["other_document_number"] or ""
        if r["entry_type"] in ("Invoice", "TDS"):
            number = r["invoice_number"] if r["entry_type"] == "Invoice" else other.split("-TDS-")[0] if "-TDS-" in other else None
            groups[mailbox.get(r["file_id"]), number].append(r)
    want = Counter()
    for (box, number), rows in groups.items():
        invoices = [r for r in rows if r["entry_type"] == "Invoice"]
        files = {r["file_id"] for r in invoices}
        days = [d for f in files if (d := day((tables.headers.get(f) or {}).get("payment_date")))]
        paid, tds = summed(r["amount_settled"] for r in invoices), summed(r["amount_settled"] for r in rows if r["entry_type"] == "TDS")
        want[box, number, paid, tds, paid + tds, len(files), min(days, default=None), max(days, default=None)] += 1
    assert found(SQ.invoice_settlement(spark, tables.root), "mailbox", "invoice_number", "paid", "tds", "net", "n_advices", "first_paid", "last_paid") == want


def test_hybrid_ledger(spark, tables):
    rules, model, asked = by_file(tables.rules, "file_id"), by_file(tables.model, "file_id", "run_id"), defaultdict(list)
    for r in tables.replies:
        asked[r["file_id"], r["run_id"]].append(r["requested_at"])
    want = Counter()
    for f in rules.keys() | {f for f, _ in model}:
        runs = [run for g, run in model if g == f]
        saved = model[f, max(runs, key=lambda run: (max(asked[f, run]), run))] if runs else []
        stated = (tables.metadata.get(f) or {}).get("payment_amount")
        if stated is None:
            stated = max((r["amount_settled"] for r in saved if r["is_payment_row"] and r["amount_settled"] is not None), default=None)
        good = [bool(c) and summed(r["amount_settled"] for r in c if not r["is_payment_row"]) == stated for c in (rules.get(f), saved)]
        name = "rules" if good[0] else "model" if good[1] else "rules" if f in rules else "model"
        want += Counter((f, r["row_idx"], name, *line(r)) for r in (rules[f] if name == "rules" else saved))
    assert found(SQ.hybrid_ledger(spark, tables.root), "file_id", "row_idx", "source", "entry_type", "amount_settled", "invoice_number", "other_document_number") == want


def test_model_accuracy(spark, tables):
    printed = by_file([r for r in tables.rules if not r["is_payment_row"]], "file_id")
    returned = by_file([r for r in tables.model if not r["is_payment_row"]], "file_id", "run_id")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (f, run), asked in by_file(tables.replies, "file_id", "run_id").items():
        if f in printed:
            first = min(asked, key=lambda r: r["reply_id"])
            theirs, ours = Counter(map(line, returned.get((f, run), []))), Counter(map(line, printed[f]))
            sums = 1, ours.total(), theirs.total(), (theirs & ours).total()
            want[first["backend"], first["model"]] = [a + b for a, b in zip(want[first["backend"], first["model"]], sums, strict=True)]
    got = {(r.backend, r.model): r for r in SQ.model_accuracy(spark, tables.root).collect()}
    assert {k: [r.n_ledgers, r.n_printed, r.n_returned, r.n_right] for k, r in got.items()} == want
    assert all(r.recall == r.n_right / r.n_printed and r.precision == (r.n_right / r.n_returned if r.n_returned else None) for r in got.values())


def test_extraction_backlog(spark, tables):
    order = ["decode", "extract", "normalize", "schema"]
    contents = defaultdict(list)
    for f in tables.files:
        name = f["path"].split("/")[-1]
        if name.endswith(".pdf") and not name.startswith(".") and f["size_bytes"] > 0:
            contents[f["content_sha1"] or f["file_id"]].append(f)
    logs, want = by_file(tables.log, "file_id"), Counter()
    for files in contents.values():
        log = [r for f in files for r in logs.get(f["file_id"], [])]
        if not any(r["stage"] == "schema" and r["status"] == "ok" for r in log):
            first = min(files, key=lambda f: (f["received_at"], f["file_id"]))
            last = max(log, key=lambda r: (r["started_at"], r["run_id"], r["file_id"], order.index(r["stage"])), default={"stage": None, "status": None})
            want[first["file_id"], first["path"], len({(r["run_id"], r["file_id"]) for r in log}), last["stage"], last["status"]] += 1
    assert found(SQ.extraction_backlog(spark, tables.root), "file_id", "path", "n_runs", "last_stage", "last_status") == want


def test_payment_rows_and_corrections(spark, tables):
    rules, rows, fixes = by_file(tables.rules, "file_id"), Counter(), Counter()
    booked = by_file([r.asDict() for r in M.ledger_run_merge(read_table(spark, tables.root, "ledger_rows")).collect()], "file_id")
    for f, lines in rules.items():
        entries, total = [r for r in lines if not r["is_payment_row"]], summed(r["amount_settled"] for r in lines if not r["is_payment_row"])
        for r in lines:
            if r["is_payment_row"]:
                off = None if r["amount_settled"] is None else r["amount_settled"] - total
                rows[f, len(entries), r["row_idx"], *line(r), total, off, off == 0] += 1
                if off == 0 and f in booked:
                    have = Counter(line(b | {"amount_settled": B.signed_amount(b["amount_settled"])}) for b in booked[f])
                    due = Counter(map(line, lines))
                    fixes += Counter((f, *k, have[k], due[k], due[k] - have[k]) for k in have | due if have[k] != due[k])
    columns = "entry_type", "amount_settled", "invoice_number", "other_document_number"
    assert found(SQ.payment_row_by_document(spark, tables.root), "file_id", "n_entries", "row_idx", *columns, "entries_total", "difference", "balanced") == rows
    assert found(SQ.ledger_corrections(spark, tables.root), "file_id", *columns, "n_booked", "n_printed", "change") == fixes


def invoice_day(text):
    for form in ("%d-%b-%Y", "%d-%b-%y", "%d/%m/%Y", "%d/%m/%y", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime((text or "").strip(), form).date()
        except ValueError:
            pass


def test_payment_register(spark, tables):
    entries = by_file([r for r in tables.rules if not r["is_payment_row"]], "file_id")
    transfers, want = defaultdict(list), Counter()
    for f, m in tables.metadata.items():
        if f in entries or m["payment_amount"] is not None:
            reference = next((r for r in (m["payment_utr"], m["payment_advice_number"]) if r and r.strip()), None)
            transfers[m["customer_name"], reference, tables.headers[f]["currency"], None if reference else f].append(f)
    for (payer, reference, currency, _), files in transfers.items():
        most = Counter()
        for f in files:
            most |= Counter(map(line, entries.get(f, [])))
        explained = summed(k[1] * n for k, n in most.items() if k[1] is not None)
        stated = max((a for f in files if (a := tables.metadata[f]["payment_amount"]) is not None), default=None)
        paid_at = min((d for f in files if (d := day(tables.headers[f]["payment_date"]))), default=None)
        want[min(files), payer, reference, currency, paid_at, len(files), stated, explained, None if stated is None else stated - explained] += 1
    assert found(SQ.payment_register(spark, tables.root), "file_id", "customer_name", "payment_reference", "currency", "payment_date", "n_files",
                 "stated", "explained", "unexplained") == want


def test_payer_payment_days(spark, tables):
    info = {f["file_id"]: f for f in tables.files}
    rows = [r for r in AQ.wide_ledger(spark, tables.root).collect() if r.doc_type == "Invoice"]
    first, groups = {}, defaultdict(list)
    for f in sorted({r.file_id for r in rows} & info.keys(), key=lambda f: (info[f]["received_at"], f)):
        first.setdefault(info[f]["content_sha1"] or f, f)
    for r in rows:
        if r.file_id not in info or first[info[r.file_id]["content_sha1"] or r.file_id] == r.file_id:
            paid, invoiced = day(r.payment_date), invoice_day(r.invoice_date)
            groups[r.customer_name, paid and paid.replace(day=1), r.currency].append(((paid - invoiced).days if paid and invoiced else None, r.amount_paid))
    got = {(r.customer_name, r.month, r.currency): r for r in SQ.payer_payment_days(spark, tables.root).collect()}
    assert got.keys() == groups.keys()
    for key, invoices in groups.items():
        days = sorted(d for d, _ in invoices if d is not None)
        weighed = [(d, a) for d, a in invoices if d is not None and a is not None and a > 0]
        r = got[key]
        assert (r.n_invoices, r.n_dated, r.median_days, r.max_days) == (len(invoices), len(days), days[(len(days) - 1) // 2] if days else None, max(days, default=None))
        assert r.mean_days == (pytest.approx(float(sum(d * a for d, a in weighed) / sum(a for _, a in weighed))) if weighed else None)


def test_extraction_triage(spark, tables):
    pages = [r.asDict() for r in read_table(spark, tables.root, "advice_pages").collect()]
    rows, records = (by_file([r.asDict() for r in query(spark, tables.root).collect()], "file_id") for query in (AQ.extract_rows, AQ.extract_labelled_rows))
    balance, want = {r.file_id: r for r in AQ.advice_balance(spark, tables.root).collect()}, Counter()
    for f, own in by_file(pages, "file_id").items():
        kept = {}
        for p in sorted((p for p in own if p["page_no"] is not None), key=lambda p: (p["decoded_at"], p["page_id"])):
            kept[p["page_no"]] = p
        n = max((p["n_pages"] for p in kept.values() if p["n_pages"] is not None), default=None)
        missing = None if n is None else sum(not (k in kept and kept[k]["text"]) for k in range(1, n + 1))
        entries, unparsed = len(rows.get(f, [])) + len(records.get(f, [])), sum(not r["parsed"] for r in rows.get(f, []))
        total = balance.get(f)
        if total and total.balanced:
            step = "keep"
        elif not any(p["text"] for p in kept.values()) or missing:
            step = "decode"
        else:
            step = "model" if not entries or unparsed or (total and total.difference) else "keep"
        want[f, missing, entries, unparsed, step] += 1
    assert found(AQ.extraction_triage(spark, tables.root), "file_id", "n_missing", "n_entries", "n_unparsed", "next_step") == want


def test_stream_balance(spark, tables):
    """Pages that arrive in three parts, the last one again, with a restart between them, give the balance of all complete files."""
    pages = read_table(spark, tables.root, "advice_pages")
    base = tempfile.mkdtemp(prefix="balance-stream-")
    for part in (0, 1, 2, 2):
        pages.where(f"pmod(hash(page_id), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{base}/source")
        balance = SJ.advice_stream_balance(spark, f"{base}/source", f"{base}/out", f"{base}/checkpoint")
    complete = {r.file_id for r in SJ.complete_files(pages).collect()}
    columns = "file_id", "entries_total", "stated_total", "difference", "balanced"
    want = Counter(tuple(r[c] for c in columns) for r in AQ.advice_balance(spark, tables.root).collect() if r.file_id in complete)
    assert found(balance, *columns) == want


def test_merge_into_stored_ledger(spark, tables):
    """One delivery, several in any order, and the same again leave the same table; other buckets keep their files."""
    rows = read_table(spark, tables.root, "ledger_rows")
    expected = sorted(map(tuple, M.ledger_run_merge(rows).collect()), key=lambda r: r[:2])
    path = tempfile.mkdtemp(prefix="stored-ledger-") + "/ledger"
    for part in (2, 0, 1, 2):
        stored = M.merge_into_ledger(path, rows.where(f"ledger_row_id % 3 = {part}"), buckets=8)
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[:2]) == expected
    before = set(stored.inputFiles())
    one = rows.where(rows.file_id == expected[0][0])
    after = set(M.merge_into_ledger(path, one, buckets=8).inputFiles())
    assert len(before - after) == 1 and sorted(map(tuple, spark.read.parquet(path).select(*stored.columns).collect()), key=lambda r: r[:2]) == expected
    empty = M.merge_into_ledger(path + "-empty", spark.createDataFrame([], LEDGER_ROWS), buckets=8)
    assert empty.count() == 0
