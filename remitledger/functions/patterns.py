"""Header patterns, in priority order per field.

These are the established look-up patterns for advice headers; results must
agree with them exactly. They are written in Python ``re`` syntax with
case-insensitive matching; ``java_pattern`` adds the flags that make Java's
engine behave the same way (Unicode classes and case, ``.`` stopping only at
``\\n``).
"""

from __future__ import annotations

# Payment advice number: digits after one of these.
ADVICE_NO_PATTERNS = [
    r"Payment[#\s]*(\d+)",
    r"Payment[- ]?Advice[- ]?(?:No|Number)[.:\s]*(\d+)",
    r"Advice[- ]?(?:No|Number)[.:\s]*(\d+)",
    r"PA[- ]?(?:No|Number)[.:\s]*(\d+)",
]

# Payment date.
PAYMENT_DATE_PATTERNS = [
    r"Payment date:\s*(\d{2}-[A-Z]{3}-\d{4})",
    r"Payment date:\s*(\d{2}/\d{2}/\d{4})",
    r"Date:\s*(\d{2}[/-][A-Z]{3}[/-]\d{4})",
    r"Date:\s*(\d{2}[/-]\d{2}[/-]\d{4})",
]

# Customer name (on real advices this often names the payee).
CUSTOMER_PATTERNS = [
    r"Remittance Advice - (.+?) Payment#",
    r"(?:Customer|Client)[- ]?(?:Name|ID):\s*(.+?)(?:\n|$)",
    r"(?:Paid to|Payee):\s*(.+?)(?:\n|$)",
]

# Currency code.
CURRENCY_PATTERNS = [
    r"Payment currency:\s*([A-Z]{3})",
    r"Currency:\s*([A-Z]{3})",
    r"Amount \(([A-Z]{3})\)",
]

HEADER_PATTERNS = {
    "payment_advice_no": ADVICE_NO_PATTERNS,
    "payment_date": PAYMENT_DATE_PATTERNS,
    "customer_name": CUSTOMER_PATTERNS,
    "currency": CURRENCY_PATTERNS,
}

# Labels of the extended header (matched case-insensitively).
UTR_LABELS = ["Payment number:", "Payment No.", "Payment Reference:", "UTR:", "Bank Ref:"]
TOTAL_LABELS = ["Payment amount:", "Total:", "Net Amount:"]
VENDOR_LABELS = ["Payment made to:", "Payee:", "Paid to:"]


def java_pattern(pattern: str) -> str:
    """Case-insensitive, Unicode-aware, ``\\n``-only line ends."""
    return "(?iUd)" + pattern
