"""Settlement stays exact and partition sizes stay bounded regardless of invoice count."""

from pyspark.sql.functions import spark_partition_id

from ledgermatch.operators import receivables
from tests.support import as_if_large, to_multiset, invoice, create_ledger, payment


@as_if_large()
def test_settlement_limits_invoices_per_partition(spark, monkeypatch):
    monkeypatch.setattr(receivables, "RECORDS_PER_TASK", 200)
    invoices = [invoice(f"I{i}") for i in range(2000)]
    payments = [payment(f"P{i}", f"I{i}") for i in range(1, 2000)]
    payments += [
        payment(f"H{i}", "I0", "1.00", "EUR" if i % 4 else "USD") for i in range(400)
    ]
    settlements = receivables.invoice_settlement(
        create_ledger(spark, invoices, payments)
    )

    assert max(to_multiset(settlements.select(spark_partition_id())).values()) <= 200
    assert to_multiset(
        settlements.select("settlement", "payment_count", "other_currency_payments")
    ) == {
        ("settled", 1, 0): 1999,
        ("settled", 100, 300): 1,
    }
