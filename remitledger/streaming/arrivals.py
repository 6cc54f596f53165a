"""The pages of each file as they arrive, kept in Spark's state store."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A page row as JSON text: with one column and one row for each file, Python spends little time on tables.
PAGE = "struct<page_id:bigint,page_no:int,n_pages:int,text:string,error:string,at:bigint>"
ARRIVED = "file_id bigint, pages string, complete boolean"


def arrive(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes in new page rows of one file (JSON in ``page``); yields all its pages, as a JSON list, if they are complete.

    The latest version of each page is kept (by ``decoded_at``, then ``page_id``), the
    largest number of pages stated, whether decoding failed and whether the file
    was passed on before. A file that was, but lacks pages since a newer version stated
    more of them, gives one row with ``complete`` false.
    """
    kept = json.loads(zlib.decompress(state.get[0])) if state.exists else {"pages": {}, "n": 0, "failed": False, "sent": False}
    pages = kept["pages"]
    for batch in batches:
        for page in map(json.loads, batch["page"].tolist()):
            kept["n"] = max(kept["n"], page.get("n_pages") or 0)
            if (no := page.get("page_no")) is None:
                kept["failed"] |= page.get("error") is not None
            elif (version := [page["at"], page["page_id"]]) >= pages.get(str(no), [version])[0]:
                pages[str(no)] = [version, page.get("text"), page.get("error")]
    numbers = {int(no) for no in pages if int(no) > 0}
    complete = kept["failed"] or bool(numbers) and len(numbers) == max(numbers) == kept["n"]
    passed_on, hidden = bool(complete and pages), kept["sent"] and not (complete and pages)
    kept["sent"] = complete
    state.update((zlib.compress(json.dumps(kept).encode(), 1),))
    if passed_on or hidden:
        rows = [{"page_id": page_id, "page_no": int(no), "n_pages": kept["n"], "text": text, "error": error, "at": at}
                for no, ((at, page_id), text, error) in pages.items()]
        yield pd.DataFrame({"file_id": [key[0]], "pages": [json.dumps(rows) if passed_on else None], "complete": [passed_on]})


def completed_pages(pages: DataFrame) -> DataFrame:
    """A stream of page rows to all pages of each file that is complete after a micro-batch touched it."""
    page = F.to_json(F.struct("page_id", "page_no", "n_pages", "text", "error", F.unix_micros("decoded_at").alias("at")))
    files = pages.select("file_id", page.alias("page")).groupBy("file_id").applyInPandasWithState(
        arrive, ARRIVED, "kept binary", "update", GroupStateTimeout.NoTimeout)
    rows = files.select("file_id", F.explode_outer(F.from_json("pages", f"array<{PAGE}>")).alias("page"), "complete")
    return rows.select("page.page_id", "file_id", "page.page_no", "page.n_pages", "page.text", "page.error",
                       F.timestamp_micros("page.at").alias("decoded_at"), "complete")
