"""remitledger: remittance advices to a reconciled settlement ledger, on Spark.

Every step is a DataFrame -> DataFrame (or Column -> Column) function built on
Spark SQL built-ins. Decoding PDFs and calling a language model are the only
steps that run Python inside tasks, and both take the decoder or model from the
caller.

Sub-packages:

- ``sources``   reading the raw tables and files, and writing ledgers out
- ``functions`` Column expressions: amounts, dates, text windows, JSON views
- ``operators`` per-document operators: pages, headers, rows, typing, ledger,
                 replies, quality checks and reports
- ``plans``     whole jobs and the named queries built from the operators
- ``streaming`` incremental intake of pages and model replies
"""

from remitledger.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
