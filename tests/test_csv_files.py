"""Tests that CSV reads and writes match Python's ``csv`` module at any file size."""

import csv
import gzip
import io
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermatch import InputError
from ledgermatch.sources import filesystem
from ledgermatch.sources.csv_files import read_csv, write_csv
from ledgermatch.sources.tables import create_local_dataframe
from tests.support import to_multiset, format_csv, read_part_files

FIELDS = ("a", "b", "c")
SCHEMA = "a string, b string, c string"
FIELD_FRAGMENTS = [
    "",
    "x",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "#",
    "NULL",
    "é",
    "😀",
    "\x00",
    "\u2028",
    "$1",
]
LINE_BREAKS = ["\n", "\r", "\r\n", "\n\n"]


def generate_csv_text(seed, fragments, n_records=400):
    """Generate CSV text with ragged records, mixed line endings, mixed quoting and blank lines."""
    rng = random.Random(seed)
    text = "a,b,c\n"
    for _ in range(n_records):
        fields = [
            "".join(rng.choices(fragments, k=3))
            for _ in range(rng.choice([0, 1, 3, 3, 3, 4]))
        ]
        line = format_csv(
            fields, [], quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        text += line.removesuffix("\r\n") + rng.choice(["\n", "\r\n"])
    return text


def python_reading(text):
    records = csv.DictReader(io.StringIO(text, newline=""))
    return Counter(tuple(record[name] for name in FIELDS) for record in records)


def write_text_file(directory, text, name="input.csv"):
    (directory / name).write_bytes(text.encode())
    return directory / name


@pytest.fixture
def as_if_huge(configure):
    """Lower the partition and Arrow batch sizes so small files span many splits and batches."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
        }
    )


@pytest.mark.parametrize(
    "pieces",
    [FIELD_FRAGMENTS, FIELD_FRAGMENTS + LINE_BREAKS],
    ids=["one-line", "line-breaks"],
)
def test_read_matches_python_csv(spark, tmp_path, pieces):
    text = generate_csv_text(1, pieces)

    assert to_multiset(
        read_csv(spark, write_text_file(tmp_path, text), FIELDS)
    ) == python_reading(text)


def test_reassembles_records_across_split_boundaries(spark, tmp_path, as_if_huge):
    multiline_record = 'long,"' + "line\n" * 400 + '",end'
    texts = [
        generate_csv_text(2, FIELD_FRAGMENTS + LINE_BREAKS) + multiline_record,
        generate_csv_text(3, FIELD_FRAGMENTS + LINE_BREAKS, 30),
    ]
    for i, text in enumerate(texts):
        write_text_file(tmp_path, text, f"{i}.csv")

    assert to_multiset(read_csv(spark, tmp_path, FIELDS)) == sum(
        map(python_reading, texts), Counter()
    )


@pytest.mark.parametrize("split_bytes", ["61", "500", "128m"])
def test_parses_malformed_quotes_consistently_across_split_sizes(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic text in which most of the quoting is deliberately malformed.
    fuzz_text = "".join(
        random.Random(6).choices(["a", ",", ",", '"', '""', "\n", "\r\n"], k=1500)
    )
    text = f'a,b,c\n1,5" disk,3\n2,"x\ny",4\n5" a,"x\ny",6" b\n{fuzz_text}a"a\n'

    assert to_multiset(
        read_csv(spark, write_text_file(tmp_path, text), FIELDS)
    ) == python_reading(text)


def test_reads_lines_longer_than_a_split(spark, tmp_path, as_if_huge):
    text = format_csv(
        FIELDS, [["x" * 1500, "y" * 900 + "\n", "z" * size] for size in (1, 2000, 300)]
    )

    assert to_multiset(
        read_csv(spark, write_text_file(tmp_path, text), FIELDS)
    ) == python_reading(text)


def test_only_records_that_cross_splits_are_shuffled(
    spark, tmp_path, as_if_huge, capsys
):
    path = write_text_file(
        tmp_path, 'a,b,c\n1,"' + "line\n" * 400 + '",3\n' + "1,2,3\n" * 400
    )
    df = read_csv(spark, path, FIELDS)
    df.explain()
    plan = capsys.readouterr().out

    assert df.inputFiles() == [path.as_uri()]
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert re.search(r"(?s)Exchange.*Filter isnotnull\(origin", plan)


@pytest.mark.parametrize("name", ["inv [1].csv", "_inv [2] ü.csv", "{a,b}*?.csv"])
def test_file_names_are_not_treated_as_globs(spark, tmp_path, name):
    write_text_file(tmp_path, "a,b,c\nnot,this,one\n", "inv 1.csv")
    path = write_text_file(tmp_path, 'a,b,c\n1,"2\n",3\n', name)
    write_csv(read_csv(spark, path, FIELDS), tmp_path / "out" / name, FIELDS)

    assert to_multiset(read_csv(spark, tmp_path / "out" / name, FIELDS)) == {
        ("1", "2\n", "3"): 1
    }


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_rejects_unterminated_quote(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic file, deliberately malformed.
    path = write_text_file(tmp_path, 'a,b,c\n1,"open,3\n' + "1,2,3\n" * 600)

    with pytest.raises(InputError, match="Unbalanced quotes .*open"):
        read_csv(spark, path, FIELDS)


@pytest.mark.parametrize(
    "text",
    [
        '"a",b,"c"',
        "a,b,c\r\n",
        "a,b,c\n1,2,3\na,b,c\n",
        'a,b,c\n1,5" disk,3\n"x"y,2,\n \n',
    ],
    ids=["quoted-header", "header-only", "repeated-header", "stray-quotes"],
)
def test_read_matches_python_csv_on_edge_cases(spark, tmp_path, text):
    assert to_multiset(
        read_csv(spark, write_text_file(tmp_path, text), FIELDS)
    ) == python_reading(text)


def test_reads_very_long_fields_and_records(spark, tmp_path):
    value = 'say "a",\n' * 100_000
    path = write_text_file(
        tmp_path, format_csv(FIELDS, [[value, "", '"' * 300_000], [","] * 200_000])
    )

    assert to_multiset(read_csv(spark, path, FIELDS)) == {
        (value, "", '"' * 300_000): 1,
        (",",) * 3: 1,
    }


def test_rejects_non_utf8_input(spark, tmp_path):
    (tmp_path / "input.csv").write_bytes("a,b,c\nchèque,2,3\n".encode("latin-1"))

    with pytest.raises(InputError, match="input.csv is not UTF-8"):
        read_csv(spark, tmp_path, FIELDS)


def test_reads_compressed_files(spark, tmp_path):
    text = generate_csv_text(4, FIELD_FRAGMENTS + LINE_BREAKS, 50)
    (tmp_path / "input.csv.gz").write_bytes(gzip.compress(text.encode()))

    assert to_multiset(read_csv(spark, tmp_path, FIELDS)) == python_reading(text)


@pytest.mark.parametrize(
    "text",
    ["", "A,B,C\n", "b,a,c\n", "a,b\n", "a,b,c,d\n", "\na,b,c\n", "\ufeffa,b,c\n1,2,3"],
)
def test_rejects_invalid_header_in_any_file(spark, tmp_path, text):
    write_text_file(tmp_path, "a,b,c\n1,2,3\n", "good.csv")
    write_text_file(tmp_path, text)

    with pytest.raises(InputError, match=f"Unexpected columns in {tmp_path}"):
        read_csv(spark, tmp_path, FIELDS)


FIELD_STRATEGY = st.lists(
    st.sampled_from(FIELD_FRAGMENTS + LINE_BREAKS) | st.text(max_size=2), max_size=3
).map("".join)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, records):
    output_dir = tmp_path_factory.mktemp("written")
    write_csv(
        create_local_dataframe(spark, records, SCHEMA).coalesce(1), output_dir, FIELDS
    )

    assert read_part_files(output_dir) == [format_csv(FIELDS, records)]
    assert to_multiset(read_csv(spark, output_dir, FIELDS)) == Counter(records)


def test_write_overwrites_previous_output_using_the_given_header(spark, tmp_path):
    write_csv(
        create_local_dataframe(spark, [("1", "2", "3")] * 9, SCHEMA), tmp_path, FIELDS
    )
    write_csv(create_local_dataframe(spark, [("4", "5", "")], SCHEMA), tmp_path, ["c"])

    assert read_part_files(tmp_path) == ['c\r\n""\r\n']
    assert to_multiset(read_csv(spark, tmp_path, ["c"])) == {("",): 1}


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_csv(
        create_local_dataframe(spark, [("1", "2", "3")], SCHEMA), tmp_path, FIELDS
    )
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, 'x', raise_error('stopped')) AS a"
    )

    with pytest.raises(Exception, match="stopped"):
        write_csv(failing_df, tmp_path, FIELDS)
    assert read_part_files(tmp_path) == ["a,b,c\r\n1,2,3\r\n"]


@pytest.mark.parametrize("step", ["write_text", "replace_file"])
def test_uncommitted_output_is_not_visible_to_readers(
    spark, tmp_path, monkeypatch, step
):
    def raise_os_error(*_):
        raise OSError("stopped for the test")

    write_csv(
        create_local_dataframe(spark, [("old", "", "")] * 8, SCHEMA),
        tmp_path / "used",
        FIELDS,
    )
    monkeypatch.setattr(filesystem, step, raise_os_error)
    for dir_name in ("used", "fresh"):
        with pytest.raises(OSError):
            write_csv(
                create_local_dataframe(spark, [("new", "", "")] * 6, SCHEMA),
                tmp_path / dir_name,
                FIELDS,
            )

    assert to_multiset(read_csv(spark, tmp_path / "used", FIELDS)) == {
        ("old", "", ""): 8
    }
    with pytest.raises(InputError):
        read_csv(spark, tmp_path / "fresh", FIELDS)


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    notes_path = write_text_file(tmp_path, "keep me", "notes.txt")

    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(create_local_dataframe(spark, [], SCHEMA), tmp_path / target, FIELDS)
    assert notes_path.read_text() == "keep me"
