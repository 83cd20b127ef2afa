"""Record linkage: vendor records that are the same supplier, and resends of the same invoice."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerflow.functions import variant as V
from ledgerflow.functions.components import shared_value_components
from ledgerflow.functions.numbering import running_offsets
from ledgerflow.functions.skew import join_heavy_keys
from ledgerflow.functions.text import clean_text
from ledgerflow.operators import intake as I


@pandas_udf(StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """Lower-cased Unicode NFKC form (Spark has no built-in Unicode normalization)."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x.lower()))


def vendor_name_key(name) -> F.Column:
    """Vendor name lower-cased, NFKC-normalized, white-space runs collapsed, trimmed."""
    collapsed = F.regexp_replace(nfkc_lower(name), r"[\s\p{Z}\x{FEFF}]+", " ")
    return clean_text(collapsed)


def vendor_identity_clusters(vendors: DataFrame) -> DataFrame:
    """Connected components of vendors sharing a normalized id or name; one row per vendor."""
    v = vendors.select(
        "vendor_key",
        F.upper(clean_text("vendor_id")).alias("nid"),
        vendor_name_key(F.col("vendor_name")).alias("nname"),
    )
    links = v.select("vendor_key", F.concat(F.lit("I:"), "nid").alias("value")).unionByName(
        v.select("vendor_key", F.concat(F.lit("N:"), "nname").alias("value"))
    )
    comp = shared_value_components(links, "vendor_key", "value")
    all_v = vendors.select("vendor_key").distinct().join(comp, "vendor_key", "left")
    all_v = all_v.select("vendor_key", F.coalesce("component", "vendor_key").alias("cluster_id")).checkpoint()
    sizes = all_v.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).withColumn("_n", F.col("cluster_size"))
    return join_heavy_keys(all_v, sizes, "cluster_id", "_n", all_v.count()).select("vendor_key", "cluster_id", "cluster_size")


def invoice_resend_chains(payloads: DataFrame) -> DataFrame:
    """Chains of accepted payloads sharing invoice number and vendor id, or number and vendor key."""
    p = I.parsed_payloads(payloads).where("accepted")
    o = F.col("obj")
    num = F.upper(V.clean_string(V.field(o, "invoiceNumber"), V.json_kind(V.field(o, "invoiceNumber"))))
    vid = F.upper(V.clean_string(V.field(o, "vendorId"), V.json_kind(V.field(o, "vendorId"))))
    vkey = V.field(o, "vendorKey")
    vkey_text = F.when(V.is_present(V.json_kind(vkey)), V.get(vkey, "$", "string"))
    k = p.select("payload_id", num.alias("num"), vid.alias("vid"), vkey_text.alias("vkey")).where(F.col("num").isNotNull())
    links = k.select("payload_id", F.concat(F.lit("V:"), "num", F.lit("|"), "vid").alias("value")).unionByName(
        k.select("payload_id", F.concat(F.lit("K:"), "num", F.lit("|"), "vkey").alias("value"))
    )
    comp = shared_value_components(links, "payload_id", "value")
    comp = comp.checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("chain_size")).withColumn("_n", F.col("chain_size"))
    chained = join_heavy_keys(comp, sizes, "component", "_n", comp.count()).where("chain_size >= 2").checkpoint()
    # Position inside a chain without a window per chain (a chain may hold a
    # third of all payloads): rank every member globally by (chain, payload)
    # with range-partitioned numbering, then subtract the chain's first rank.
    shift = F.lit(str(2**63)).cast("decimal(38,0)")
    order = (F.col("component").cast("decimal(38,0)") * shift + F.col("payload_id")).cast("decimal(38,0)")
    ranked = running_offsets(chained.withColumn("_order", order), "_order", {"_rank": F.lit(1)})
    ranked = ranked.checkpoint()
    first = ranked.groupBy("component").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return join_heavy_keys(ranked, first, "component", "_n", ranked.count()).select(
        "payload_id",
        F.col("component").alias("chain_id"),
        "chain_size",
        (F.col("_rank") - F.col("_first") + 1).cast("int").alias("position"),
    )
