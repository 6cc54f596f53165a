"""Row-at-a-time Python versions of the jobs, written independently of the
Spark code, used as the expected side of the tests.

They follow the same written rules with Python's ``re`` and ``json`` on
plain lists and dicts; they are slow and only meant for small inputs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

AMT = r"\*?\(?(?:\d{1,3}(?:,\d{3})+|\d+)\.\d{2}\)?"
CENT = Decimal("0.01")


def q2(d: Decimal) -> Decimal:
    return d.quantize(CENT, rounding=ROUND_HALF_UP)


def signed_amount(s):
    if s is None:
        return None
    s = s.strip()
    s = re.sub(r"^(?:Rs\.|[^\W\d_]{3})\s*", "", s)
    s = s.replace("*", "").replace(",", "")
    m = re.fullmatch(r"\((\d+(?:\.\d+)?)\)", s)
    if m:
        return -q2(Decimal(m.group(1)))
    m = re.fullmatch(r"(-?)(\d+(?:\.\d+)?)", s)
    if m:
        v = q2(Decimal(m.group(2)))
        return -v if m.group(1) else v
    return None


def coerce_amount(s):
    if s is None:
        return None
    t = re.sub(r"[^0-9.\-]", "", s)
    if not re.fullmatch(r"-?(?:\d+\.?\d*|\.\d+)", t):
        return None
    try:
        return q2(Decimal(t))
    except InvalidOperation:
        return None


def clean_payment_amount(s):
    if s is None:
        return None
    t = re.sub(r"[^0-9.]", "", s)
    if not re.fullmatch(r"(?:\d+\.?\d*|\.\d+)", t):
        return None
    return q2(Decimal(t))


# ---------------------------------------------------------------- pages

def page_versions(pages):
    best = {}
    for p in pages:
        if p["page_no"] is None:
            continue
        k = (p["file_id"], p["page_no"])
        rank = (p["decoded_at"], p["page_id"])
        if k not in best or rank > (best[k]["decoded_at"], best[k]["page_id"]):
            best[k] = p
    return best


def assemble(pages):
    files = {p["file_id"] for p in pages}
    kept = page_versions(pages)
    out = {}
    for f in files:
        nums = sorted(n for (fid, n) in kept if fid == f)
        parts = []
        for n in nums:
            t = kept[(f, n)]["text"]
            if t:
                parts.append(f"--- PAGE {n} ---\n{t}\n\n")
        out[f] = {"text": "".join(parts), "n_pages": len(nums),
                  "has_error": any(p["error"] is not None for p in pages if p["file_id"] == f)}
    return out


# ---------------------------------------------------------------- lines

def content_lines(text):
    raw = re.split(r"\r?\n", text)
    lines = [(i, l.strip()) for i, l in enumerate(raw)]
    header = " ".join(lines[1][1].split()) if len(lines) > 1 else None
    out = []
    for i, l in lines:
        if re.fullmatch(r"--- PAGE \d+ ---", l):
            continue
        m = re.fullmatch(r"(?:\S+\s+)?(\d+)/(\d+)", l)
        if m and int(m.group(1)) <= int(m.group(2)):
            continue
        if l and header is not None and " ".join(l.split()) == header:
            continue
        out.append((i, l))
    return out


ANCHOR = re.compile(r"^(?:(.*?)\s+)?(" + AMT + r")\s+(" + AMT + r")(?:\s+(" + AMT + r"))?$")
ONE = re.compile(r"^(\d+)\s+(\S+)\s+(\d{2}/\d{2}/\d{4})\s+(.+?)\s+(" + AMT + r")$")
DH = r"\d{2}-[A-Za-z]{3}-"
YR = r"(?:\d{4}|\d{2})"


def table_rows(text):
    ls = [(i, l) for i, l in content_lines(text) if l]
    rows = []
    for k, (i, l) in enumerate(ls):
        def at(d):
            j = k + d
            return ls[j][1] if 0 <= j < len(ls) else None
        m = ANCHOR.match(l)
        o = ONE.match(l) if not m else None
        if not m and not o:
            continue
        row = dict(line_no=i, serial=None, doc_number=None, doc_date=None, description=None,
                   discount=None, amount_paid=None, remaining=None, parsed=False)
        if o:
            row.update(serial=o.group(1), doc_number=o.group(2), doc_date=o.group(3),
                       description=o.group(4), amount_paid=signed_amount(o.group(5)), parsed=True)
            rows.append(row)
            continue
        body, a1, a2, a3 = m.group(1) or "", m.group(2), m.group(3), m.group(4)
        p1, p2, n1, n2 = at(-1), at(-2), at(1), at(2)
        num = desc = date = None
        shape = None
        if p1 is not None and n1 is not None:
            if re.fullmatch(DH, p1) and re.fullmatch(YR, n1):
                shape = "A"
                parts = body.split(None, 1)
                num = parts[0] if parts else ""
                desc = parts[1] if len(parts) > 1 else ""
                date = p1 + n1
            elif (mb := re.fullmatch(r"(.+?)\s+(" + DH + ")", p1)) and (nb := re.fullmatch(r"(.+?)\s+(" + YR + ")", n1)):
                shape = "B"
                num, desc, date = mb.group(1) + nb.group(1), body, mb.group(2) + nb.group(2)
            elif (mc := re.fullmatch("(" + DH + r")\s+(.+)", p1)) and (nc := re.fullmatch("(" + YR + r")\s+(.+)", n1)) \
                    and p2 is not None and n2 is not None:
                shape = "C"
                num, desc, date = p2 + body + n2, mc.group(2) + nc.group(2), mc.group(1) + nc.group(1)
        if shape:
            if a3:
                disc, paid, rem = a1, a2, a3
            else:
                disc, paid, rem = None, a1, a2
            row.update(doc_number=num or None, description=desc or None, doc_date=date or None,
                       discount=signed_amount(disc), amount_paid=signed_amount(paid),
                       remaining=signed_amount(rem), parsed=True)
        rows.append(row)
    return rows


def labelled_records(text):
    blocks, cur = [], []
    for i, l in content_lines(text):
        if not l:
            if cur:
                blocks.append(cur)
            cur = []
        else:
            cur.append((i, l))
    if cur:
        blocks.append(cur)
    out = []
    for b in blocks:
        if not any(l.startswith("Invoice Number:") for _, l in b):
            continue
        if any(ANCHOR.match(l) or ONE.match(l) for _, l in b):
            continue
        fields = {}
        for _, l in b:
            if ":" in l:
                k, v = l.split(":", 1)
                k, v = k.strip(), v.strip()
                if k and k not in fields:
                    fields[k] = v
        out.append({"line_no": b[0][0], "fields": fields})
    return out


# ---------------------------------------------------------------- headers


def global_metadata(text, h):
    """``h``: the advice's pattern header, which has tests of its own."""

    def first(p, flags=re.IGNORECASE):
        m = re.search(p, text, flags)
        return m.group(1).strip() if m and m.group(1).strip() else None

    via = None
    for line in text.split("\n"):
        if re.search(r"' via ", line, re.IGNORECASE):
            m = re.search(r"<([^>]*)>", line)
            via = m.group(1).strip() if m and m.group(1).strip() else None
            break
    totals = re.findall(r"(?:Payment amount:|Total:|Net Amount:)\s*(\S+)", text, re.IGNORECASE)
    pos = [a for a in (signed_amount(t) for t in totals) if a is not None and a > 0]
    return {
        "payment_advice_number": h["payment_advice_no"],
        "sender_mail": via,
        "original_sender_mail": first(r"Reply-To:\s*(\S+)"),
        "vendor_name": first(r"^\s*(?:Payment made to:|Payee:|Paid to:)([^\n]*)$", re.IGNORECASE | re.MULTILINE),
        "customer_name": first(r"^([^\n]*?) issued the following payment", re.IGNORECASE | re.MULTILINE),
        "payment_date": h["payment_date"],
        "payment_utr": first(r"(?:Payment number:|Payment No\.|Payment Reference:|UTR:|Bank Ref:)\s*(\S+)"),
        "payment_amount": max(pos) if pos else None,
    }


def entry_type(number, description):
    t = f"{number or ''} {description or ''}".lower()

    def word(w):
        return re.search(r"(?<![^\W_])" + re.escape(w) + r"(?![^\W_])", t) is not None

    if any(k in t for k in ("bdpo", "co-op", "coop", "bd-coop", "marketing")):
        return "BDPO"
    if word("tds"):
        return "TDS"
    if any(k in t for k in ("debit", "return", "damage")) or word("rtv"):
        return "Debit note"
    if word("payment") or word("bank receipt") or word("utr"):
        return "Bank receipt"
    return "Invoice"


def ledger(pages, headers):
    docs = assemble(pages)
    out = []
    for f, d in docs.items():
        text = d["text"]
        if not text:
            continue
        trows = table_rows(text)
        recs = labelled_records(text)
        entries = [dict(r, src="t") for r in trows] + [
            dict(line_no=r["line_no"], serial=None, doc_number=r["fields"].get("Invoice Number") or None,
                 description=r["fields"].get("Description"), amount_paid=signed_amount(r["fields"].get("Amount Paid")),
                 src="l") for r in recs]
        entries.sort(key=lambda e: e["line_no"])
        if not entries:
            continue
        meta = global_metadata(text, headers[f])
        ref = next((v for v in (meta["payment_utr"], meta["payment_advice_number"]) if v and v.strip()), None)
        pay_at = None
        if ref is not None or (meta["payment_amount"] or 0) != 0:
            pay_at = min(len(entries), 5)
        head = [meta["payment_advice_number"], meta["sender_mail"], meta["original_sender_mail"],
                meta["vendor_name"], meta["customer_name"]]
        for i, e in enumerate(entries):
            et = entry_type(e["doc_number"], e["description"])
            num = e["doc_number"] if e["doc_number"] is not None and e["doc_number"].strip() else e["serial"]
            idx = i + 1 if pay_at is not None and i >= pay_at else i
            out.append((f, idx, *head, et, e["amount_paid"], num if et != "Invoice" else None,
                        num if et == "Invoice" else None, False))
        if pay_at is not None:
            out.append((f, pay_at, *head, "BDPO", meta["payment_amount"], ref, None, True))
    return out


# ---------------------------------------------------------------- replies

def render(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def loads(t):
    if t is None:
        return False, None
    try:
        return True, json.loads(t)
    except ValueError:
        return False, None


def structure(reply):
    ok, v = loads(reply)

    def shape_of(val):
        if isinstance(val, dict) and isinstance(val.get("global_metadata"), dict) and isinstance(val.get("financial_entries"), list):
            return "object", val["global_metadata"], val["financial_entries"]
        if isinstance(val, list):
            return "list", {}, val
        return None

    s = shape_of(v) if ok else None
    if s:
        return s
    if not ok and reply is not None:
        m = re.search(r"(?:^|\n)```json[^\S\n]*\r?\n(.*?)```", reply, re.S)
        if m:
            ok2, v2 = loads(m.group(1))
            s2 = shape_of(v2) if ok2 else None
            if s2:
                return ("fenced",) + s2[1:]
    return "none", {}, []


WRAP = ["result", "results", "items", "data", "entries", "normalized_items", "normalized_entries"]


def unwrap(reply):
    ok, v = loads(reply)
    if not ok:
        return []
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        for k in WRAP:
            if k in v and isinstance(v[k], list):
                return v[k]
        return [v]
    return []


def replay(replies):
    seen = {}
    for r in replies:
        seen[r["reply_id"]] = r
    groups = defaultdict(list)
    for r in seen.values():
        if r["stage"] == "normalize":
            groups[(r["file_id"], r["run_id"], r["batch_no"])].append(r)
    kept = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["attempt"], r["reply_id"]))
        pick = None
        for r in rs:
            n = len(unwrap(r["reply"]))
            if r["n_sent"] is not None and n >= r["n_sent"]:
                pick = r
                break
        kept[k] = pick or rs[-1]
    return kept
