"""Checks that stop wrong payments: invoices against orders and receipts, double billing, changed vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.session import shared_folder


def three_way_match(staged: DataFrame, po_lines: DataFrame, purchase_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every PO-matched line still to be imported, with what keeps it from matching its order and receipt.

    ``issues`` names, in this order, ``no_receipt``, ``vendor``, ``price`` and ``quantity`` (all open
    lines of the PO line together bill more than was received and not yet invoiced), or
    only ``no_po_line``. Unknown vendors and prices raise nothing; matched lines have no issues.

    Orders and receipts are looked up once per pair of PO and receipt line, however many invoice lines name it.
    """
    shared_folder(staged.sparkSession)
    lines = staged.where("status != 'IMPORTED'").select("staging_id", "vendor_key", F.explode("lines").alias("l")).where("l.line_type = 'PO_MATCHED'")
    quantity = F.coalesce("l.quantity", F.lit(0))
    lines = lines.select(
        F.col("l.line_id").alias("line_id"),
        "staging_id",
        "vendor_key",
        F.col("l.unit_cost").alias("unit_cost"),
        F.when(F.col("l.line_amount") < 0, -F.abs(quantity)).otherwise(quantity).alias("billed"),
        F.struct("l.po_line_key", "l.rcvr_line_key").alias("pair"),
    ).checkpoint()
    pairs = lines.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.sum("billed").alias("billed"))
    pairs = pairs.select("pair", "pair.*", "n", "billed").checkpoint()
    billed = pairs.groupBy("po_line_key").agg(F.sum("billed").cast("decimal(38,4)").alias("billed_qty"))
    still_open = F.aggregate(
        "dists",
        F.lit(0).cast("decimal(38,4)"),
        lambda total, d: (total + F.coalesce(d["qty_received"], F.lit(0)) - F.coalesce(d["qty_invoiced"], F.lit(0))).cast("decimal(38,4)"),
    )
    ordered = po_lines.select("po_line_key", "po_key", F.col("unit_cost").alias("po_cost"), still_open.alias("open_qty"))
    ordered = ordered.join(billed, "po_line_key").join(purchase_orders.select("po_key", F.col("vendor_key").alias("po_vendor")), "po_key", "left")
    received = receipts.select(F.explode("lines").alias("r")).select(F.col("r.receipt_line_key").alias("rcvr_line_key"), "r.po_line_key").distinct()
    known = pairs.select("pair", "po_line_key", "rcvr_line_key", "n").join(ordered.drop("po_key"), "po_line_key", "left")
    known = known.join(received.withColumn("received", F.lit(True)), ["po_line_key", "rcvr_line_key"], "left").drop("rcvr_line_key").checkpoint()
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    matched = join_heavy_keys(lines.drop("billed"), known, "pair", "n", total)
    found = F.array_compact(
        F.array(
            F.when(F.col("received").isNull(), "no_receipt"),
            F.when(F.col("vendor_key") != F.col("po_vendor"), "vendor"),
            F.when(F.col("unit_cost") != F.col("po_cost"), "price"),
            F.when(F.col("billed_qty") > F.col("open_qty"), "quantity"),
        )
    )
    issues = F.when(F.col("open_qty").isNull(), F.array(F.lit("no_po_line"))).otherwise(found)
    return matched.select("line_id", "staging_id", "po_line_key", "billed_qty", "open_qty", issues.alias("issues"))


def duplicate_payment_risk(vouchers: DataFrame, manual_vouchers: DataFrame, max_days: int = 14) -> DataFrame:
    """Vouchers that may bill the same thing twice: one vendor, one positive amount, near dates, different numbers.

    ``twins`` is how many such vouchers lie within ``max_days``; ``nearest_source`` and
    ``nearest_key`` name the closest in time (then the lowest key, then a manual one). Numbers
    are compared without outer spaces and without case.

    No pairs are built. Vouchers are counted by day, and each day keeps its two lowest
    vouchers of different numbers, of which at least one is a twin of any other number. A vendor's standing charge
    thus costs one row per day, however often it is billed.
    """
    shared_folder(vouchers.sparkSession)

    def rows(df: DataFrame, source: str) -> DataFrame:
        number = F.upper(F.trim("tran_id")).alias("number")
        return df.where("tran_amt > 0").select(F.lit(source).alias("source"), "voucher_key", "vendor_key", "tran_amt", "balance", F.unix_date(F.to_date("tran_date")).alias("day"), number)

    every = rows(vouchers, "vouchers").unionByName(rows(manual_vouchers, "manual_vouchers"))
    every = every.withColumn("at", F.struct("vendor_key", "tran_amt", "day")).drop("day")
    bills = every.groupBy("at", "number").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("voucher_key", "source")).alias("low")).checkpoint()
    lowest = bills.withColumn("rank", F.row_number().over(Window.partitionBy("at").orderBy("low"))).where("rank <= 2")
    lowest = lowest.groupBy("at").agg(F.collect_list(F.struct("at.day", "low", "number")).alias("lowest"))
    days = bills.groupBy("at").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("numbers")).join(lowest, "at")

    def near(*same: str) -> Window:
        return Window.partitionBy("at.vendor_key", "at.tran_amt", *same).orderBy("at.day").rangeBetween(-max_days, max_days)

    around = days.select("at", "numbers", F.sum("n").over(near()).alias("all"), F.flatten(F.collect_list("lowest").over(near())).alias("lowest")).checkpoint()
    bills = bills.withColumn("own", F.sum("n").over(near("number")))
    total = around.agg(F.coalesce(F.sum("numbers"), F.lit(0))).first()[0]
    bills = join_heavy_keys(bills, around.where(F.size("lowest") > 1), "at", "numbers", total).where(F.col("all") > F.col("own"))
    others = F.filter("lowest", lambda x: x["number"] != F.col("number"))
    nearest = F.array_min(F.transform(others, lambda x: F.struct(F.abs(x["day"] - F.col("at.day")).alias("days"), x["low"].alias("low"))))
    bills = bills.select("at", "number", (F.col("all") - F.col("own")).alias("twins"), nearest["low"].alias("nearest"))
    return every.join(bills, ["at", "number"]).select(
        "source",
        "voucher_key",
        "vendor_key",
        "tran_amt",
        "balance",
        "twins",
        F.col("nearest.source").alias("nearest_source"),
        F.col("nearest.voucher_key").alias("nearest_key"),
    )


def vendor_master_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Vendors of both extracts whose id, name or company differ but for outer spaces, with old and new values."""
    columns = ["vendor_id", "vendor_name", "company_id"]
    old = earlier.select("vendor_key", *[F.trim(c).alias(f"old_{c}") for c in columns])
    new = later.select("vendor_key", *[F.trim(c).alias(f"new_{c}") for c in columns])
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), c) for c in columns]))
    rows = old.join(new, "vendor_key").withColumn("changed", changed).where(F.size("changed") > 0)
    return rows.select("vendor_key", "changed", *[f"{side}_{c}" for c in columns for side in ("old", "new")])
