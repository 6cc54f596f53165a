"""Per-document operators: pages to documents, headers, printed rows, typing,
the ledger, model replies, quality checks, merges, reports, spreadsheets,
intake and model requests. Each is a DataFrame -> DataFrame function.
"""
