"""GL account suggestion for invoice lines, learned from staged lines with a known account.

A line of a purchase order gets the account that its PO line is distributed to. For
all others the model is a back-off table of account frequencies: it uses
the most specific feature combination seen in training and
suggests that combination's most frequent account, scored by its share.
Every table is a grouped count, so training scales with the line history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text
from ledgerflow.session import shared_folder

# Feature combinations from most to least specific.
BACKOFF = [
    ["vendor_key", "line_type", "line_number"],
    ["vendor_key", "line_number"],
    ["vendor_key", "item_key"],
    ["vendor_key", "line_type", "description"],
    ["vendor_key", "line_type"],
    ["vendor_key"],
    ["item_key"],
    ["line_type", "line_number"],
    ["line_type"],
]


def labelled_lines(staged: DataFrame) -> DataFrame:
    """Staged lines with the features the model uses and their account (null when unknown)."""
    return staged.select("staging_id", "vendor_key", F.explode("lines").alias("l")).select(
        "staging_id",
        F.col("l.line_id").alias("line_id"),
        "vendor_key",
        F.col("l.po_line_key").alias("po_line_key"),
        F.col("l.line_type").alias("line_type"),
        F.col("l.line_number").alias("line_number"),
        F.col("l.item_key").alias("item_key"),
        F.lower(clean_text(F.col("l.description"))).alias("description"),
        F.col("l.gl_account_key").alias("gl_account_key"),
    )


def train(lines: DataFrame) -> list[DataFrame]:
    """One table per back-off level: features -> (top account, its share, support)."""
    tables = []
    for level, keys in enumerate(BACKOFF):
        t = lines.where(F.col("gl_account_key").isNotNull())
        for k in keys:
            t = t.where(F.col(k).isNotNull())
        counts = t.groupBy(*keys, "gl_account_key").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy(*keys).agg(
            F.max_by("gl_account_key", F.struct("n", -F.col("gl_account_key"))).alias(f"g{level}"),
            (F.max("n") / F.sum("n")).alias(f"s{level}"),
        )
        tables.append(best)
    return tables


def with_po_account(lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Adds ``po_account``: the account of the first distribution of the line's PO line that names one."""
    accounts = F.filter(F.transform("dists", lambda d: d["gl_account_key"]), lambda k: k.isNotNull())
    accounts = po_lines.select("po_line_key", F.get(accounts, F.lit(0)).alias("po_account")).where("po_account is not null")
    return lines.join(accounts, "po_line_key", "left")


def suggest(lines: DataFrame, tables: list[DataFrame], fallback: DataFrame) -> DataFrame:
    """The PO line's account, else the most specific matching suggestion, else the overall top account."""
    out = lines
    for keys, t in zip(BACKOFF, tables):
        out = out.join(t, keys, "left")
    levels = range(len(BACKOFF))
    g = F.coalesce("po_account", *[F.col(f"g{i}") for i in levels], fallback.select("g").scalar())
    po_score = F.when(F.col("po_account").isNotNull(), fallback.select("po_score").scalar())
    s = F.coalesce(po_score, *[F.when(F.col(f"g{i}").isNotNull(), F.col(f"s{i}")) for i in levels], fallback.select("s").scalar())
    return out.select("line_id", g.alias("gl_account_key"), s.cast("double").alias("score"))


def gl_account_suggestion(staged: DataFrame, po_lines: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Suggestions for the held-out lines (invoices with ``staging_id % holdout_mod == 0``).

    The score of a PO line's account is the share of training lines with one where it was right.
    """
    shared_folder(staged.sparkSession)
    lines = with_po_account(labelled_lines(staged).where(F.col("gl_account_key").isNotNull()), po_lines).checkpoint()
    held = F.col("staging_id") % holdout_mod == 0
    training = lines.where(~held)
    test = lines.where(held).drop("gl_account_key")
    counts = training.groupBy("gl_account_key").agg(F.count(F.lit(1)).alias("n"))
    total = training.agg(F.count(F.lit(1)).alias("t"), F.coalesce(F.avg((F.col("po_account") == F.col("gl_account_key")).cast("double")), F.lit(1.0)).alias("po_score"))
    top = counts.agg(F.max_by("gl_account_key", F.struct("n", -F.col("gl_account_key"))).alias("g"), F.max("n").alias("n"))
    fallback = top.select("g", (F.col("n") / total.select("t").scalar()).alias("s"), total.select("po_score").scalar().alias("po_score"))
    return suggest(test, train(training), fallback)
