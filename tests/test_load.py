"""The full refresh is idempotent, validated, and atomic."""

from collections import Counter
from decimal import Decimal

import pytest

from ledgermatch import InputError, Ledger, LoadRejected, load_files
from ledgermatch.jobs import merge, quarantine, register, uploads
from ledgermatch.jobs.extracts import (
    build_attempt_log,
    load_in_order,
    get_stored_extract_date,
)
from ledgermatch.jobs.ledger_files import LedgerFiles
from ledgermatch.jobs.load import Load
from ledgermatch.operators import joins
from ledgermatch.schemas import INVOICES
from ledgermatch.sources.tables import SCHEMAS, extract_schema, create_local_dataframe
from tests.support import (
    to_multiset,
    day,
    invoice,
    collect_tuples,
    payment,
    write_input_csvs,
)

OLD_RECORDS = ([invoice("old")], [payment("old", "old")])
NEW_RECORDS = (
    [invoice("A", "1.50"), invoice(" B,", "-2.00", customer="")],
    [payment("1", "A", "1.50")],
)


def read_ledger_multisets(store):
    return tuple(to_multiset(df) for df in store.snapshot().ledger())


def to_multisets(datasets):
    return tuple(Counter(records) for records in datasets)


def test_load_is_idempotent(store, tmp_path):
    inputs = write_input_csvs(tmp_path, *NEW_RECORDS)
    first_totals = load_files(store, *inputs)
    second_totals = load_files(store, *inputs)

    assert collect_tuples(first_totals) == [
        ("invoices", 2, 2, True, Decimal("-0.5"), Decimal("-0.5"), True, True),
        ("payments", 1, 1, True, Decimal("1.5"), Decimal("1.5"), True, True),
    ]
    assert collect_tuples(second_totals) == collect_tuples(first_totals)
    assert read_ledger_multisets(store) == to_multisets(NEW_RECORDS)


@pytest.mark.parametrize(
    ("amount", "in_store"), [("1.005", "2.02"), ("1.000000000000000001", "2.00")]
)
def test_fractional_cents_load_but_fail_control_totals(
    store, tmp_path, amount, in_store
):
    totals = load_files(
        store, *write_input_csvs(tmp_path, [invoice(key, amount) for key in "AB"])
    )

    assert collect_tuples(
        totals, "source_amount", "database_amount", "amount_valid", "totals_agree"
    ) == [
        (2 * Decimal(amount), Decimal(in_store), False, False),
        (0, 0, True, False),
    ]


def test_load_ignores_extra_fields_and_pads_currencies(store, tmp_path):
    load_files(
        store, *write_input_csvs(tmp_path, [(*invoice("A", currency="€"), "surplus")])
    )

    assert read_ledger_multisets(store) == to_multisets(
        ([invoice("A", currency="€  ")], [])
    )


# Deliberately invalid synthetic payment records, keyed by expected error message.
INVALID_RECORD_CASES = {
    "key '1' occurs 2 times": payment("1", "B"),
    "amount is missing or invalid": payment("2", "A", "10000000000.00"),
    "currency is missing or invalid": payment("2", "A", currency="USDX"),
    "payment_date is missing or invalid": ("2", "A", "2025-02-30", "1", "USD", "card"),
    "payment_method is missing or invalid": payment("2", "A")[:5],
}


def test_invalid_record_in_one_input_leaves_both_tables_unchanged(
    spark, store, tmp_path
):
    load_files(store, *write_input_csvs(tmp_path, *OLD_RECORDS))
    for message, record in INVALID_RECORD_CASES.items():
        with pytest.raises(LoadRejected, match=f"payments: {message}") as exc_info:
            load_files(
                store,
                *write_input_csvs(tmp_path, NEW_RECORDS[0], [*NEW_RECORDS[1], record]),
            )
        assert exc_info.value.source_rows == {"invoices": 2, "payments": 2}
        assert f"'{record[0]}' " in str(exc_info.value) and "payments.csv" in str(
            exc_info.value
        )
        assert ("'2025-02-30'" in str(exc_info.value)) == ("2025-02-30" in record)

    assert read_ledger_multisets(store) == to_multisets(OLD_RECORDS)
    assert collect_tuples(spark.table("reconciliation_results"), "invoice_id") == [
        ("old",)
    ]
    assert len(list((tmp_path / "store" / "raw_invoices").iterdir())) == 1


def test_missing_file_and_invalid_header_errors_include_filename(store, tmp_path):
    invoices_path, payments_path = write_input_csvs(tmp_path)

    with pytest.raises(FileNotFoundError, match="absent.csv"):
        load_files(store, tmp_path / "absent.csv", payments_path)
    with pytest.raises(
        InputError, match="Unexpected columns in .*invoices.csv.* 'invoice_id,cu"
    ):
        load_files(store, invoices_path, invoices_path)
    assert store.snapshot().version == 0


def test_interrupted_load_is_invisible_to_readers_and_needs_no_cleanup(
    spark, store, tmp_path
):
    load_files(store, *write_input_csvs(tmp_path / "old", *OLD_RECORDS))
    old_ledger = store.snapshot().ledger()
    inputs = write_input_csvs(tmp_path / "new", *NEW_RECORDS)

    interrupted_load = Load(store, *inputs)
    interrupted_load.stage_table(INVOICES)
    assert read_ledger_multisets(store) == to_multisets(OLD_RECORDS)
    with pytest.raises(RuntimeError):
        interrupted_load.publish()

    load_files(store, *inputs)
    assert read_ledger_multisets(store) == to_multisets(NEW_RECORDS)
    assert spark.table("reconciliation_results").count() == 2
    assert to_multiset(old_ledger.invoices) == Counter(OLD_RECORDS[0])
    assert [folder.split("/")[-2] for folder in store.superseded_folders(2)] == [
        "raw_invoices"
    ]


def test_loads_and_uploads_preserve_unrelated_tables(spark, store, tmp_path):
    inputs = write_input_csvs(tmp_path, [invoice("A")])
    for day_offset in (0, 7):
        load_files(store, *inputs)
        assert (
            merge.RESULTS_TABLE
            not in register.record_run(store, day(day_offset)).tables
        )
        merge.store_results(store)
    uploads.run_uploads(
        store, create_local_dataframe(spark, [], SCHEMAS["upload_files"])
    )

    assert collect_tuples(
        register.read_register(store.snapshot()), "invoice_id", "runs_open"
    ) == [("A", 2)]
    assert read_ledger_multisets(store) == to_multisets(([invoice("A")], []))


def test_load_does_not_sample_for_hot_keys(store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        joins, "_salt_counts", lambda *_: pytest.fail("The payments were sampled")
    )
    load_files(store, *write_input_csvs(tmp_path, *NEW_RECORDS))


def test_backfill_continues_after_missing_extract(spark, store, tmp_path):
    write_input_csvs(tmp_path / str(day(0)), *OLD_RECORDS)
    write_input_csvs(tmp_path / str(day(2)), *NEW_RECORDS)
    attempts = load_in_order(
        store,
        [day(2), day(1), day(0)],
        lambda date: LedgerFiles.under(tmp_path / str(date)),
    )
    attempt_log = build_attempt_log(spark, attempts).filter("dataset = 'invoices'")

    assert collect_tuples(attempt_log, "extract_date", "accepted", "source_rows") == [
        (day(0), True, 1),
        (day(1), False, None),
        (day(2), True, 2),
    ]
    assert get_stored_extract_date(store) == day(2)


def test_rerun_with_quarantine_overwrites_only_reloaded_extract(spark, store):
    def build_extracts(*dated_amounts):
        rows = [
            (
                i,
                day(day_offset),
                f"I{i}",
                "C",
                "2025-01-01",
                "2025-01-31",
                amount,
                "USD",
            )
            for i, (day_offset, amount) in enumerate(dated_amounts)
        ]
        return Ledger.build(
            lambda dataset: create_local_dataframe(
                spark, rows if dataset is INVOICES else [], extract_schema(dataset)
            )
        )

    first_snapshot = quarantine.load_with_quarantine(
        store, build_extracts((0, "?"), (0, "1"), (7, "n/a"))
    )
    rerun_snapshot = quarantine.load_with_quarantine(store, build_extracts((7, "2")))
    quarantined = first_snapshot.read(quarantine.quarantine_table(INVOICES))
    counts = quarantine.count_load_outcomes(rerun_snapshot)

    assert sorted(collect_tuples(quarantined, "amount", "reason")) == [
        ("?", "invalid"),
        ("n/a", "invalid"),
    ]
    assert sorted(
        collect_tuples(counts, "extract_date", "invalid_rows", "loaded_amount")
    ) == [
        (day(0), 1, 1),
        (day(7), 0, 2),
    ]
