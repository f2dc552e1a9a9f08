"""Models beat a naive baseline on held-out records and do not leak data from after their cutoff."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from ledgermatch.models.forecast import forecast_receipts
from ledgermatch.models.segments import SHARE_COLUMNS, segment_customers
from ledgermatch.models.unusual import PRIOR_PAYMENTS, rank_unusual_payments
from ledgermatch.plans import predictions
from tests.support import (
    to_multiset,
    day,
    invoice,
    create_ledger,
    collect_tuples,
    payment,
    run_sql,
    write_tables,
)

OUTCOMES_SQL = """
SELECT invoice_id, invoice_date::TEXT AS issued, due_date::TEXT AS due,
       min(payment_date)::TEXT AS paid, min(payment_date) - invoice_date AS lag,
       coalesce(min(payment_date) > due_date, true)::INT AS late
FROM raw_invoices LEFT JOIN raw_payments USING (invoice_id)
GROUP BY invoice_id, invoice_date, due_date
"""


def query_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def copy_with_table_overrides(data_dir, output_dir, **overrides):
    """Copy the ledger and review tables, replacing each overridden table with its query result."""
    default_queries = {
        name: f"FROM {name}"
        for name in ("raw_invoices", "raw_payments", "match_reviews")
    }
    rows_by_table = {
        name: to_multiset(run_sql(sql, data_dir))
        for name, sql in (default_queries | overrides).items()
    }
    return write_tables(output_dir, **rows_by_table)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_late_payment_model_beats_base_rate(spark, medium_dir):
    outcomes = query_to_pandas(OUTCOMES_SQL, medium_dir)
    scored = (
        predictions.late_payment_model(spark, medium_dir).toPandas().merge(outcomes)
    )
    base_rate = outcomes.query(
        "issued < '2025-10-01' and due < '2025-10-01'"
    ).late.mean()
    labeled = scored.query("due <= '2025-12-31'")
    brier_score = np.mean((labeled.late_probability - labeled.late) ** 2)

    assert len(scored) == (outcomes.issued >= "2025-10-01").sum()
    assert scored.late_probability.between(0, 1).all()
    assert brier_score < 0.9 * np.mean((base_rate - labeled.late) ** 2)


def test_days_to_pay_model_beats_median_baseline(spark, medium_dir):
    outcomes = query_to_pandas(OUTCOMES_SQL, medium_dir)
    scored = predictions.days_to_pay_model(spark, medium_dir).toPandas().merge(outcomes)
    median_lag = outcomes.query(
        "issued < '2025-10-01' and paid < '2025-10-01'"
    ).lag.median()
    labeled = scored.query("issued < '2025-12-01'").dropna()

    assert np.isfinite(scored.predicted_days).all()
    assert (labeled.predicted_days - labeled.lag).abs().mean() < 0.8 * (
        median_lag - labeled.lag
    ).abs().mean()


def test_match_model_beats_equal_amount_baseline(spark, medium_dir):
    labels = query_to_pandas(
        """SELECT review_id, is_match, (p.amount = i.amount)::INT AS same_amount
           FROM match_reviews r JOIN raw_payments p USING (payment_id)
           JOIN raw_invoices i ON i.invoice_id = r.invoice_id WHERE is_match IS NOT NULL""",
        medium_dir,
    )
    scored = predictions.orphan_match_model(spark, medium_dir).toPandas().merge(labels)
    baseline_auc = compute_roc_auc(scored.same_amount, scored.is_match)

    assert compute_roc_auc(scored.match_probability, scored.is_match) > max(
        baseline_auc, 0.9
    )


def test_forecast_beats_median_baseline(spark, medium_dir):
    daily_receipts = query_to_pandas(
        """SELECT payment_date, sum(amount)::DOUBLE AS received FROM raw_payments
           WHERE currency = 'USD' GROUP BY ALL ORDER BY ALL""",
        medium_dir,
    ).set_index("payment_date")["received"]
    forecast = predictions.cash_receipts_forecast(spark, medium_dir).where(
        "currency = 'USD'"
    )
    predicted = pd.Series(
        dict(collect_tuples(forecast, "forecast_date", "forecast_amount"))
    )
    actual = daily_receipts.reindex(predicted.index, fill_value=0)
    baseline = daily_receipts[dt.date(2025, 12, 4) : dt.date(2025, 12, 31)].median()

    assert sorted(predicted.index) == [
        day(day_offset) for day_offset in range(365, 393)
    ]
    assert (predicted - actual).abs().sum() < (baseline - actual).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    payments = [payment(str(week), "A", paid=7 * week) for week in range(6)]
    payments += [payment("huge", "A", "9999999999.99", paid=7)]
    payments += [payment("long ago", "A", currency="€  ", paid=-900)]
    forecast = forecast_receipts(
        create_ledger(spark, [], payments).payments, day(40), days=9
    )

    assert set(collect_tuples(forecast)) == {
        (currency, day(day_offset), 100 * (currency == "USD" and day_offset % 7 == 0))
        for currency in ("USD", "€")
        for day_offset in range(41, 50)
    }


PRE_OCTOBER_OVERRIDES = {
    "raw_payments": "FROM raw_payments WHERE payment_date < '2025-10-01'"
}
FUTURE_DATA_OVERRIDES = {
    "late_payment_model": PRE_OCTOBER_OVERRIDES,
    "days_to_pay_model": PRE_OCTOBER_OVERRIDES,
    "cash_receipts_forecast": {
        "raw_payments": "FROM raw_payments WHERE year(payment_date) < 2026"
    },
    "orphan_match_model": {"match_reviews": """
            SELECT * REPLACE (is_match = (reviewed_at < '2025-11-01 00:00:00+00') AS is_match)
            FROM match_reviews"""},
}


@pytest.mark.parametrize("name", FUTURE_DATA_OVERRIDES)
def test_model_has_no_future_data_leakage(spark, small_dir, tmp_path, name):
    modified_dir = copy_with_table_overrides(
        small_dir, tmp_path, **FUTURE_DATA_OVERRIDES[name]
    )
    original_predictions, modified_predictions = (
        {
            row[:-1]: row[-1]
            for row in getattr(predictions, name)(spark, data_dir).collect()
        }
        for data_dir in (small_dir, modified_dir)
    )

    assert len(set(original_predictions.values())) > 1
    assert original_predictions == modified_predictions


@pytest.mark.parametrize("name", FUTURE_DATA_OVERRIDES)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, name):
    predicted = [
        row[-1] for row in getattr(predictions, name)(spark, awkward_dir).collect()
    ]

    assert predicted and np.isfinite(predicted).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_customers_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments = predictions.customer_segments(spark, data_dir)
    expected_shares = run_sql(
        """SELECT customer_id, avg(unpaid), avg(mismatched), avg(late) FROM (
               SELECT customer_id, (count(payment_id) = 0)::INT AS unpaid,
                      max(if(p.amount != i.amount OR p.currency != i.currency, 1, 0)) AS mismatched,
                      max(if(payment_date > due_date, 1, 0)) AS late
               FROM raw_invoices i LEFT JOIN raw_payments p USING (invoice_id)
               GROUP BY customer_id, invoice_id)
           GROUP BY customer_id""",
        data_dir,
    )
    customers = segments.toPandas()
    centroids = customers.groupby("segment")[list(SHARE_COLUMNS)].mean()
    deltas = customers[list(SHARE_COLUMNS)].to_numpy()[:, None] - centroids.to_numpy()

    assert to_multiset(segments.drop("segment")) == to_multiset(expected_shares)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean((deltas**2).sum(axis=2).argmin(axis=1) == customers.segment) >= 0.99


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    invoices = [invoice(key, customer=key) for key in "ABC"]
    segments = segment_customers(create_ledger(spark, invoices, [payment("1", "A")]))

    assert dict(collect_tuples(segments, "customer_id", "segment")) == {
        "A": 0,
        "B": 1,
        "C": 1,
    }


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    customer_profiles = {"small": (20, 10, "card"), "large": (90_000, 60, "check")}
    anomalies = {"amount": {"amount": 90_000}, "timing": {"paid": 200}}
    anomalies |= {"currency": {"currency": "SEK"}, "method": {"method": "check"}}
    invoices = []
    payments = [payment("orphan", "?", 1000, paid=30)]
    for customer, (amount, lag, method) in customer_profiles.items():
        for i in range(200):
            invoices.append(
                invoice(f"{customer}{i}", amount + i % 5, customer=customer)
            )
            key = invoices[-1][0]
            payments.append(
                payment(key, key, amount + i % 5, paid=lag + i % 7, method=method)
            )
    for feature, overrides in anomalies.items():
        payments.append(
            payment(feature, "small0", **{"amount": 22, "paid": 12, **overrides})
        )
    ranked = rank_unusual_payments(create_ledger(spark, invoices, payments)).collect()

    assert [row.unusual_rank for row in ranked] == list(range(1, len(payments) + 1))
    assert {row.payment_id: row.main_reason for row in ranked[:4]} == dict(
        zip(anomalies, anomalies)
    )


def test_anomaly_scores_match_row_wise_reference_implementation(spark, awkward_dir):
    payments = query_to_pandas(
        """SELECT payment_id, coalesce('of ' || customer_id, 'orphans') AS payer, payment_method,
                  p.currency, round(100 * ln(1 + abs(p.amount))) AS amount,
                  (payment_date - invoice_date)::DOUBLE AS timing
           FROM raw_payments p LEFT JOIN raw_invoices USING (invoice_id)""",
        awkward_dir,
    ).set_index("payment_id")

    def score_payment(row):
        payer_payments = payments[payments.payer == row.payer]
        category_masks = (
            payer_payments[column] == row[column]
            for column in ("currency", "payment_method")
        )
        score = sum(-np.log(mask.mean()) for mask in category_masks)
        for feature in row[["amount", "timing"]].dropna().index:
            payer_values = payer_payments[feature].drop(row.name)
            global_values = payments[feature].dropna()
            values = np.concatenate([payer_values, global_values])
            weights = [1] * len(payer_values) + [
                PRIOR_PAYMENTS / len(global_values)
            ] * len(global_values)
            mean = np.average(values, weights=weights)
            variance = max(np.average((values - mean) ** 2, weights=weights), 1)
            score += 2.5 * np.log1p((row[feature] - mean) ** 2 / variance / 4)
        return score

    ranked = collect_tuples(
        predictions.unusual_payments(spark, awkward_dir), "payment_id", "unusual_score"
    )

    assert dict(ranked) == pytest.approx(
        payments.apply(score_payment, axis=1).to_dict()
    )
    assert ranked == sorted(ranked, key=lambda row: -row[1])
