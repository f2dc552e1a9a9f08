"""Tests for parsing uploaded CSV files and for the outputs the upload job persists."""

import csv
import io
import random
from collections import defaultdict

from ledgermatch.jobs import uploads
from ledgermatch.operators.reports import CSV_HEADER, to_csv_lines, sort_for_report
from ledgermatch.operators.uploads import read_records
from ledgermatch.schemas import INVOICES, PAYMENTS
from ledgermatch.sources.tables import SCHEMAS, read_table, create_local_dataframe
from tests.support import (
    format_csv,
    timestamp_at_hour,
    invoice,
    collect_tuples,
    payment,
    make_upload_row,
)


def test_parsing_matches_python_csv_reader_on_fuzzed_input(spark):
    # Synthetic text, with quoting that is mostly malformed on purpose.
    rng = random.Random(0)
    tokens = ["a", " ", ",", ",", '"', '""', "\n", "\r\n", "\\", "é"]
    bodies = ["".join(rng.choices(tokens, k=25)) for _ in range(2000)]
    header = format_csv(INVOICES.fields, [])
    files = [
        (i, i, "invoices", "", timestamp_at_hour(0), header + body)
        for i, body in enumerate(bodies)
    ]
    records_df = read_records(
        INVOICES, create_local_dataframe(spark, files, SCHEMAS["upload_files"])
    )

    assert set(collect_tuples(records_df, *records_df.columns[:5])) == {
        (i, record_number, len(fields), *[*fields, None][:2])
        for i, body in enumerate(bodies)
        for record_number, fields in enumerate(
            filter(None, csv.reader(io.StringIO(body, newline=""))), 1
        )
    }


def test_uploads_are_stored_atomically_and_downloaded_separately(
    spark, store, tmp_path
):
    files = [
        make_upload_row(1, 1, INVOICES, [invoice("A", "1.005")]),
        make_upload_row(2, 1, PAYMENTS, [payment("1", "B")]),
        make_upload_row(3, 2, INVOICES, [invoice("B")]),
        make_upload_row(4, 2, PAYMENTS, [payment("1", "B"), payment("1", "B")]),
        make_upload_row(5, 3, INVOICES, [invoice("B")]),
        make_upload_row(6, 3, PAYMENTS, [payment("1", "B")]),
        make_upload_row(7, 3, PAYMENTS, [payment("second file in the slot", "B")]),
    ]
    result = uploads.run_uploads(
        store, create_local_dataframe(spark, files, SCHEMAS["upload_files"])
    )
    for upload_id in (1, 3):
        uploads.download_exceptions(store, upload_id, tmp_path / str(upload_id))

    assert collect_tuples(
        result.checks.filter("verdict != 'ok'"), "upload_id", "verdict"
    ) == [(2, "duplicate_key")]
    assert [sorted(collect_tuples(df, "upload_id")) for df in result.ledger] == [
        [(1,), (3,)]
    ] * 2
    assert dict(collect_tuples(result.control_totals, "upload_id", "totals_agree")) == {
        1: False,
        3: True,
    }
    assert (tmp_path / "1").read_bytes().decode() == (
        f"{CSV_HEADER}\r\n"
        "missing_payment,A,,C,2025-01-01,2025-01-31,,1.01,,USD,,,-1.01\r\n"
        "missing_invoice,B,1,,,,2025-01-15,,100.00,,USD,card,100.00\r\n"
    )
    assert (tmp_path / "3").read_bytes().decode() == f"{CSV_HEADER}\r\n"


def test_index_maps_each_upload_to_its_csv_byte_ranges(
    spark, store, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "RECORDS_PER_FILE", 10)
    result = uploads.run_uploads(store, read_table(spark, awkward_dir, "upload_files"))
    exceptions_df = sort_for_report(
        result.detail().filter("reconciliation_status != 'matched'")
    )
    expected = defaultdict(bytes)
    actual = defaultdict(bytes)
    part_contents = set()
    for upload_id, line in collect_tuples(to_csv_lines(exceptions_df, ["upload_id"])):
        expected[upload_id] += f"{line}\r\n".encode()
    for entry in result.index.orderBy("first_byte").collect():
        (part_file,) = (tmp_path / "store" / entry.folder).glob("part-*")
        part_contents.add(data := part_file.read_bytes())
        actual[entry.upload_id] += data[entry.first_byte :][: entry.n_bytes]

    assert actual == expected
    assert len(part_contents) > 1 and all(
        data.startswith(CSV_HEADER.encode()) for data in part_contents
    )
