"""Match payments to invoices when the payment reference is incorrect, ambiguous or missing.

List prices make amounts heavily skewed, so no matcher builds the cross product of the payments and
invoices that share an amount. Results are still exact.

``items`` is a ledger of unmatched records, as returned by ``by_amount.get_open_items``: its
currencies are trimmed, and it is cheap to read several times.
"""
