"""Many-to-many settlements: groups of invoices and payments connected by payment references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ledgermatch.functions.money import total
from ledgermatch.matching.by_reference import find_referenced_invoices
from ledgermatch.operators.components import connected_components
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.reconcile import orphan_payments, trim_currencies
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize


def settlement_groups(ledger: Ledger) -> DataFrame:
    """Return the totals of each connected group of two or more invoices, and whether it balances.

    Only payments that reference several invoices create edges. Each such payment links its invoices
    to the one with the lowest id and is counted under that invoice. The graph therefore contains
    only those invoices and needs no edge for every pair of them.
    """
    ledger = trim_currencies(ledger)
    links = materialize(
        find_referenced_invoices(
            materialize(orphan_payments(ledger)), ledger.invoices
        ).select(
            "invoice_id",
            F.min("invoice_id").over(Window.partitionBy("payment_id")).alias("lowest"),
            col("payment_amount").alias("amount"),
            col("payment_currency").alias("currency"),
        )
    )
    edges = links.filter("invoice_id != lowest").select("invoice_id", "lowest")
    components = connected_components(edges).toDF("invoice_id", "component")

    invoices, direct_payments, remittances = (
        df.select("invoice_id", "amount", "currency")
        for df in (*ledger, links.filter("invoice_id = lowest"))
    )
    records = Ledger(invoices, direct_payments.union(remittances)).stacked()
    members = lookup(records, components, "invoice_id", "inner")
    is_invoice = col("dataset") == "invoices"
    invoice_total = total("amount", is_invoice)
    payment_total = total("amount", ~is_invoice)
    return (
        members.groupBy("component")
        .agg(
            F.min("invoice_id").alias("group_id"),
            count_if(is_invoice).alias("invoice_count"),
            count_if(~is_invoice).alias("payment_count"),
            invoice_total.alias("invoice_total"),
            payment_total.alias("payment_total"),
            (
                (F.min("currency") == F.max("currency"))
                & (invoice_total == payment_total)
            ).alias("is_balanced"),
        )
        .drop("component")
    )
