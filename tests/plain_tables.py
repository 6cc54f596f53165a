"""The raw tables of a folder in plain Python, with the ledgers that other tests check."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from remitledger.plans import advice_queries as AQ
from remitledger.plans import corpus_queries as CQ
from remitledger.plans import reply_queries as RQ
from remitledger.sources.tables import read_table

import bruteforce as B


class Tables:
    """The raw tables of a folder and the ledgers that other tests check."""

    def __init__(self, spark, root: str) -> None:
        def rows(df):
            return [r.asDict(recursive=True) for r in df.collect()]

        self.root = root
        self.files = rows(read_table(spark, root, "advice_files"))
        self.replies = list({r["reply_id"]: r for r in rows(read_table(spark, root, "model_replies"))}.values())
        self.log = rows(read_table(spark, root, "run_log"))
        self.booked = rows(read_table(spark, root, "ledger_rows"))
        self.headers = {r["file_id"]: r for r in rows(AQ.extract_header(spark, root))}
        self.metadata = {r["file_id"]: r for r in rows(AQ.extract_global_metadata(spark, root))}
        names = "file_id row_idx advice_number sender_mail original_sender_mail vendor_name customer_name entry_type amount_settled other_document_number invoice_number is_payment_row"
        pages = rows(read_table(spark, root, "advice_pages"))
        self.rules = [dict(zip(names.split(), r, strict=True)) for r in B.ledger(pages, self.headers)]
        self.model = rows(RQ.reply_ledger_replay(spark, root))
        self.sheets = rows(CQ.sheet_advice_lines(spark, root))


def line(r):
    return r["entry_type"], r["amount_settled"], r["invoice_number"], r["other_document_number"]


def found(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def summed(amounts):
    return sum((a for a in amounts if a is not None), Decimal(0))


def day(text):
    for form in ("%d-%b-%Y", "%d/%m/%Y", "%d-%m-%Y"):
        try:
            return dt.datetime.strptime((text or "").strip(), form).date()
        except ValueError:
            pass


def by_file(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]].append(r)
    return out
