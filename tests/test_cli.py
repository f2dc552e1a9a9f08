"""End-to-end CLI tests, from generating input files to exporting exceptions."""

from ledgermatch import attach
from ledgermatch.cli import main
from ledgermatch.schemas import INVOICES, PAYMENTS
from tests.support import (
    invoice,
    read_part_files,
    payment,
    make_upload_row,
    write_input_csvs,
    write_tables,
)


def test_generate_load_and_report(spark, tmp_path, capsys):
    input_args = [
        f"--{name}={tmp_path}/{name}.csv" for name in ("invoices", "payments")
    ]
    store_arg = f"--store={tmp_path}/store"
    size_args = ["--count=30", "--anomalies-per-type=2"]

    assert main(["generate", *size_args, f"--output-dir={tmp_path}"]) == 0
    assert main(["load", *input_args, store_arg]) == 0
    assert main(["report", store_arg, f"--output={tmp_path}/out"]) == 0
    assert f"{tmp_path}/out: 8 exceptions" in capsys.readouterr().out
    assert "INV-ORPHAN-000002" in "".join(read_part_files(tmp_path / "out"))

    assert main(["run", *input_args, store_arg]) == 0
    assert "Missing invoices / orphan payments" in capsys.readouterr().out


def test_failures_print_single_line_error_messages(spark, tmp_path, capsys):
    assert main(["generate", "--count=0", f"--output-dir={tmp_path}"]) == 1
    assert (
        main(["load", f"--invoices={tmp_path}/absent.csv", f"--store={tmp_path}"]) == 1
    )
    assert main(["report", f"--store={tmp_path}"]) == 1

    assert capsys.readouterr().err.splitlines() == [
        "error: A ledger needs at least one invoice, not 0",
        f"error: No such input: {tmp_path}/absent.csv",
        f"error: Nothing has been loaded into {tmp_path}",
    ]


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "status_counts", awkward_dir, f"--output={tmp_path}/counts"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 5


def test_reporting_requires_only_the_store_path(spark, tmp_path, capsys):
    invoices_path, payments_path = write_input_csvs(
        tmp_path, map(invoice, "AB"), [payment("1", "A")]
    )
    store_arg = f"--store={tmp_path}/store"
    assert (
        main(
            [
                "load",
                f"--invoices={invoices_path}",
                f"--payments={payments_path}",
                store_arg,
            ]
        )
        == 0
    )
    assert main(["register", "2025-03-07", store_arg]) == 0
    assert main(["compact", store_arg]) == 0
    assert main(["detail", store_arg, f"--output={tmp_path}/detail"]) == 0
    assert main(["query", "receivables_aging", f"{tmp_path}/store"]) == 0
    new_session = spark.newSession()
    attach(new_session, tmp_path / "store")

    _, matched, unpaid = "".join(read_part_files(tmp_path / "detail")).splitlines()
    assert matched.startswith("1,matched,A,1,") and unpaid.endswith(
        ",-100.00,2025-03-07,1"
    )
    assert "days_over_90" in capsys.readouterr().out
    assert new_session.sql("SELECT count(*) FROM reconciliation_results").first() == (
        2,
    )


def test_downloads_exceptions_for_an_upload(spark, tmp_path):
    upload_rows = [
        make_upload_row(1, 7, INVOICES, [invoice("A")]),
        make_upload_row(2, 7, PAYMENTS, []),
    ]
    store_arg = f"--store={tmp_path}/store"
    output_path = tmp_path / "seven.csv"

    assert (
        main(["uploads", write_tables(tmp_path, upload_files=upload_rows), store_arg])
        == 0
    )
    assert main(["download", "8", str(output_path), store_arg]) == 1
    assert main(["download", "7", str(output_path), store_arg]) == 0
    assert main(["download", "7", str(output_path), store_arg]) == 1
    assert output_path.read_text().splitlines()[1].startswith("missing_payment,A,")
