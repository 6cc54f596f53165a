"""Named queries that weigh several sources of the same payments against each
other: the corpus ledger, invoices over all advices, rules against model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitledger.functions.dates import ENTRY_DATE_FORMATS, PAYMENT_DATE_FORMATS, parse_date
from remitledger.operators import intake as I
from remitledger.operators import ledger as L
from remitledger.operators import merge as M
from remitledger.operators import replies as RP
from remitledger.operators import sheets as S
from remitledger.operators.classify import classify_entries, route_document_number
from remitledger.plans import advice
from remitledger.plans import reply_queries as RQ
from remitledger.schemas import AMOUNT, LEDGER, TOTAL
from remitledger.session import checkpoint_root
from remitledger.sources.tables import read_table

# What makes two ledger lines the same, whatever their order and header.
LINE = ["entry_type", "amount_settled", "invoice_number", "other_document_number"]


def _advices(spark: SparkSession, root: str) -> advice.Advices:
    """Headers and entries of all advices, computed once for queries that use them more than once."""
    checkpoint_root(spark)
    return advice.Advices(advice.build(read_table(spark, root, "advice_pages")).table.drop("text").checkpoint())


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Joins on equal keys, NULL equal to NULL; keeps the left side's keys."""
    right = right.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns))
    match = F.lit(True)
    for key in keys:
        match = match & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return left.join(right, match, how).drop(*(f"_{key}" for key in keys))


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def sheet_ledger(sheet_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Spreadsheet advices as ledger rows, without header values and payment rows."""
    lines = route_document_number(classify_entries(S.sheet_lines(sheet_rows, aliases)))
    order = Window.partitionBy("file_id").orderBy("row_no", "sheet_row_id")
    lines = lines.withColumns({"row_idx": F.row_number().over(order) - 1, "amount_settled": F.col("amount"), "is_payment_row": F.lit(False)})
    return lines.select(*(F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER.fields))


def superseded_copies(files: DataFrame, with_rows: DataFrame) -> DataFrame:
    """Files (file_id) whose content counts under another file.

    Only files in ``with_rows`` compete, so a readable copy stands in for an original
    that gave nothing; of these the earliest received stays.
    """
    copies = files.where(F.col("content_sha1").isNotNull()).join(with_rows, "file_id", "left_semi").select("content_sha1", "received_at", "file_id")
    first = copies.groupBy("content_sha1").agg(F.min(F.struct("received_at", "file_id")).alias("first"))
    return copies.join(first, "content_sha1").where(F.col("file_id") != F.col("first.file_id")).select("file_id")


def _corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus ledger with each file's mailbox and payment date."""
    files = read_table(spark, root, "advice_files")
    pdf = _advices(spark, root)
    sheet = sheet_ledger(read_table(spark, root, "sheet_rows"), read_table(spark, root, "heading_aliases")).checkpoint()
    with_rows = pdf.table.where(F.size("entries") > 0).select("file_id").union(sheet.select("file_id")).distinct()
    columns = [F.col(c) for c in LEDGER.fieldNames()]
    lines = (pdf.lines.select(F.lit("pdf").alias("source"), *columns, parse_date(F.col("header.payment_date"), PAYMENT_DATE_FORMATS).alias("payment_date"))
             .unionByName(sheet.select(F.lit("sheet").alias("source"), *columns), allowMissingColumns=True))
    lines = lines.join(superseded_copies(files, with_rows), "file_id", "left_anti").join(files.select("file_id", "mailbox"), "file_id", "left")
    return lines.withColumn("sender_mail", F.when(F.col("source") == "sheet", F.col("mailbox")).otherwise(F.col("sender_mail")))


def corpus_settlement_ledger(spark: SparkSession, root: str) -> DataFrame:
    """PDF and spreadsheet advices in one ledger, each re-sent advice counted once."""
    return _corpus_lines(spark, root).select("file_id", "source", *LEDGER.fieldNames()[1:])


def invoice_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor mailbox and invoice, over all advices: paid, tax withheld, dates and number of advices.

    A tax row belongs to the invoice whose number stands before its ``-TDS-``, in
    whatever advice. Rows are first summed within each file, so that the rows
    without a number, a very large group, spread over all tasks.
    """
    lines = _corpus_lines(spark, root).where(F.col("entry_type").isin("Invoice", "TDS"))
    is_invoice, other = F.col("entry_type") == "Invoice", F.col("other_document_number")
    lines = lines.select(
        F.lower("mailbox").alias("mailbox"),
        F.when(is_invoice, F.col("invoice_number")).when(other.contains("-TDS-"), F.substring_index(other, "-TDS-", 1)).alias("invoice_number"),
        "file_id", "payment_date", "amount_settled", is_invoice.alias("is_invoice"))
    in_file = lines.groupBy("mailbox", "invoice_number", "file_id").agg(
        _total(F.when(F.col("is_invoice"), F.col("amount_settled"))).alias("paid"),
        _total(F.when(~F.col("is_invoice"), F.col("amount_settled"))).alias("tds"),
        F.bool_or("is_invoice").alias("pays"), F.max("payment_date").alias("at"))
    paid_at = F.when(F.col("pays"), F.col("at"))
    sums = in_file.groupBy("mailbox", "invoice_number").agg(
        _total(F.col("paid")).alias("paid"), _total(F.col("tds")).alias("tds"), F.count_if("pays").alias("n_advices"),
        F.min(paid_at).alias("first_paid"), F.max(paid_at).alias("last_paid"))
    return sums.select("mailbox", "invoice_number", "paid", "tds", (F.col("paid") + F.col("tds")).cast(TOTAL).alias("net"),
                       "n_advices", "first_paid", "last_paid")


def hybrid_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each advice's rules ledger, or its saved model ledger where only that adds up to the stated payment."""
    rules = _advices(spark, root)
    replies = RP.once(read_table(spark, root, "model_replies"))
    model = RQ.build(replies).ledger.checkpoint()
    printed = F.when(~F.col("is_payment_row"), F.col("amount_settled"))
    runs = (model.groupBy("file_id", "run_id").agg(_total(printed).alias("model_total"), F.max(F.when(F.col("is_payment_row"), F.col("amount_settled"))).alias("paid"))
            .join(replies.groupBy("file_id", "run_id").agg(F.max("requested_at").alias("at")), ["file_id", "run_id"])
            .groupBy("file_id").agg(F.max_by(F.struct("run_id", "model_total", "paid"), F.struct("at", "run_id")).alias("model")))
    totals = rules.ledger.groupBy("file_id").agg(_total(printed).alias("rules_total"))
    stated = F.coalesce("stated", "model.paid")
    adds_up = [F.coalesce(total == stated, F.lit(False)) for total in (F.col("rules_total"), F.col("model.model_total"))]
    from_rules = adds_up[0] | (~adds_up[1] & F.col("rules_total").isNotNull())
    choice = (totals.join(runs, "file_id", "full").join(rules.table.select("file_id", "stated"), "file_id", "left")
              .select("file_id", from_rules.alias("from_rules"), F.col("model.run_id").alias("run_id")).checkpoint())
    columns = LEDGER.fieldNames()
    chosen = rules.ledger.join(choice.where("from_rules"), "file_id", "left_semi").select(*columns, F.lit("rules").alias("source"))
    other = model.join(choice.where("not from_rules"), ["file_id", "run_id"], "left_semi").select(*columns, F.lit("model").alias("source"))
    return chosen.unionByName(other).select("file_id", "row_idx", "source", *columns[2:])


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per backend and model, how many printed entries its saved ledgers reproduce.

    Equal rows are counted on both sides and the smaller count is right, so each
    printed row vouches for one returned row at most.
    """
    replies = RP.once(read_table(spark, root, "model_replies"))
    printed = advice.build(read_table(spark, root, "advice_pages")).ledger.where("not is_payment_row")
    printed = printed.groupBy("file_id", *LINE).agg(F.count("*").alias("n_printed")).checkpoint()
    returned = RQ.build(replies).ledger.where("not is_payment_row").groupBy("file_id", "run_id", *LINE).agg(F.count("*").alias("n_returned"))
    right = F.least("n_returned", F.coalesce("n_printed", F.lit(0)))
    returned = (_same(returned, printed, ["file_id", *LINE]).groupBy("file_id", "run_id")
                .agg(F.sum("n_returned").alias("n_returned"), F.sum(right).alias("n_right")))
    pairs = (replies.groupBy("file_id", "run_id").agg(F.min_by(F.struct("backend", "model"), "reply_id").alias("by"))
             .join(printed.groupBy("file_id").agg(F.sum("n_printed").alias("n_printed")), "file_id")
             .join(returned, ["file_id", "run_id"], "left"))
    sums = pairs.groupBy("by.backend", "by.model").agg(
        F.count("*").alias("n_ledgers"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_printed", "n_returned", "n_right")))
    return sums.select("*", (F.col("n_right") / F.col("n_printed")).alias("recall"), F.try_divide("n_right", "n_returned").alias("precision"))


def extraction_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Advices that no run has finished yet, each distinct content once, with how far it came."""
    files = I.scan_files(read_table(spark, root, "advice_files")).where("size_bytes > 0")
    # A file without a hash is a content of its own.
    files = files.select("file_id", "path", "received_at", "content_sha1", F.when(F.col("content_sha1").isNull(), F.col("file_id")).alias("own"))
    stage = F.array_position(F.array(*map(F.lit, ("decode", "extract", "normalize", "schema"))), F.col("stage"))
    runs = read_table(spark, root, "run_log").groupBy("file_id", "run_id").agg(
        F.max(F.struct("started_at", "run_id", "file_id", stage.alias("at"), "stage", "status")).alias("last"),
        F.bool_or((F.col("stage") == "schema") & (F.col("status") == "ok")).alias("finished"))
    runs = runs.groupBy("file_id").agg(F.count("*").alias("n_runs"), F.max("last").alias("last"), F.bool_or("finished").alias("finished"))
    contents = files.join(runs, "file_id", "left").groupBy("content_sha1", "own").agg(
        F.min_by(F.struct("file_id", "path"), F.struct("received_at", "file_id")).alias("first"),
        F.coalesce(F.sum("n_runs"), F.lit(0)).alias("n_runs"), F.max("last").alias("last"), F.coalesce(F.bool_or("finished"), F.lit(False)).alias("finished"))
    return contents.where("not finished").select("first.*", "n_runs", F.col("last.stage").alias("last_stage"), F.col("last.status").alias("last_status"))


def payment_row_by_document(spark: SparkSession, root: str) -> DataFrame:
    """The payment row of every advice, checked against the sum of its entries."""
    lines = advice.build(read_table(spark, root, "advice_pages")).ledger
    payment, amount = F.col("is_payment_row"), F.col("amount_settled")
    files = lines.groupBy("file_id").agg(
        F.count_if(~payment).cast("int").alias("n_entries"), F.max(F.when(payment, F.struct("row_idx", *LINE, "is_payment_row"))).alias("row"),
        F.coalesce(F.sum(F.when(~payment, amount)), F.lit(0)).cast(AMOUNT).alias("entries_total"))
    difference = (F.col("row.amount_settled") - F.col("entries_total")).cast(AMOUNT)
    return files.where("row is not null").select(
        "file_id", "n_entries", "row.row_idx", "row.entry_type", "row.amount_settled", "row.other_document_number", "row.invoice_number",
        "row.is_payment_row", "entries_total", difference.alias("difference"), F.coalesce(difference == 0, F.lit(False)).alias("balanced"))


def ledger_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the booked ledger lacks or holds too often, by advices whose printed entries add up."""
    printed = advice.build(read_table(spark, root, "advice_pages")).ledger.select("file_id", "is_payment_row", *LINE).checkpoint()
    payment, amount = F.col("is_payment_row"), F.col("amount_settled")
    balanced = (printed.groupBy("file_id").agg(F.coalesce(F.sum(F.when(~payment, amount)), F.lit(0)).alias("entries"), F.max(F.when(payment, amount)).alias("stated"))
                .where("entries = stated").select("file_id"))
    booked = M.ledger_run_merge(read_table(spark, root, "ledger_rows"))
    booked = booked.withColumn("amount_settled", M.signed_amount("amount_settled")).select("file_id", *LINE, F.lit(1).alias("b"), F.lit(0).alias("p"))
    judged = balanced.join(booked.select("file_id").distinct(), "file_id", "left_semi")
    both = booked.unionByName(printed.select("file_id", *LINE, F.lit(0).alias("b"), F.lit(1).alias("p")))
    counts = both.groupBy("file_id", *LINE).agg(F.sum("b").alias("n_booked"), F.sum("p").alias("n_printed")).where("n_booked <> n_printed")
    return counts.join(judged, "file_id", "left_semi").select("*", (F.col("n_printed") - F.col("n_booked")).alias("change"))


def payment_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per bank transfer: what the payer stated, what its advices explain and what stays open.

    Advices with the same payer, payment reference and currency describe one
    transfer. An entry counts as often as in the advice that holds it most often, so
    re-sent copies add nothing and partial copies complete each other.
    """
    advices = _advices(spark, root)
    transfer = ["customer_name", "payment_reference", "currency", "own"]

    def keyed(rows: DataFrame, *columns: str | Column) -> DataFrame:
        # An advice without a reference is a transfer of its own.
        return L.with_payment(rows).select(
            "file_id", F.col("metadata.customer_name").alias("customer_name"), F.col("reference").alias("payment_reference"),
            F.col("header.currency").alias("currency"), F.when(F.col("reference").isNull(), F.col("file_id")).alias("own"), *columns)

    paid_at = parse_date(F.col("header.payment_date"), PAYMENT_DATE_FORMATS)
    files = keyed(advices.table.where((F.size("entries") > 0) | F.col("stated").isNotNull()), "stated", paid_at.alias("payment_date"))
    entries = keyed(advices.lines.where("not is_payment_row"), *LINE)
    most = (entries.groupBy("file_id", *transfer, *LINE).agg(F.count("*").alias("n"))
            .groupBy(*transfer, *LINE).agg(F.max("n").alias("n")))
    explained = most.select(*transfer, (F.col("amount_settled") * F.col("n")).cast(TOTAL).alias("explained"))
    sums = files.unionByName(explained, allowMissingColumns=True).groupBy(*transfer).agg(
        F.min("file_id").alias("file_id"), F.min("payment_date").alias("payment_date"), F.count("file_id").alias("n_files"),
        F.max("stated").cast(AMOUNT).alias("stated"), _total(F.col("explained")).alias("explained"))
    return sums.select("file_id", *transfer[:3], "payment_date", "n_files", "stated", "explained",
                       (F.col("stated") - F.col("explained")).cast(TOTAL).alias("unexplained"))


def payer_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from invoice date to payment, per payer, payment month and currency; re-sent advices count once.

    ``mean_days`` is weighted by the amount paid. Days take few distinct values, so a
    payer's median is found from their counts, however many invoices it pays.
    """
    header = F.col("metadata.payment_date"), F.col("header.currency").alias("currency")
    rows = _advices(spark, root).lines.where("not is_payment_row and entry_type = 'Invoice'").select(
        "file_id", "customer_name", header[1], "amount_settled", parse_date(header[0], PAYMENT_DATE_FORMATS).alias("paid_at"),
        parse_date(F.col("entry.doc_date"), ENTRY_DATE_FORMATS).alias("invoiced_at"))
    copies = superseded_copies(read_table(spark, root, "advice_files"), rows.select("file_id").distinct())
    rows = rows.join(copies, "file_id", "left_anti").withColumns(
        {"month": F.trunc("paid_at", "month"), "days": F.date_diff("paid_at", "invoiced_at")})
    weight = F.when(F.col("days").isNotNull() & (F.col("amount_settled") > 0), F.col("amount_settled"))
    return rows.groupBy("customer_name", "month", "currency").agg(
        F.count("*").alias("n_invoices"), F.count("days").alias("n_dated"),
        F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"), F.max("days").alias("max_days"),
        (F.sum(weight * F.col("days")).cast("double") / F.sum(weight).cast("double")).alias("mean_days"))
