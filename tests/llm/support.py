"""Test helpers for building small synthetic corpora and inspecting query plans."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermatch.llm.tables import SCHEMAS
from ledgermatch.sources.tables import create_local_dataframe, table_path

_SYLLABLES = "ka lo mi ren tu sa vé ol ni do bra ü ges pha win".split()


def prose(seed, n_words):
    """Generate synthetic sentences. Different seeds share at most a few consecutive words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_documents():
    """Return rows with null, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        (5, prose("long", 40_000)),
        (6, prose("twice", 30)),
        (6, prose("twice", 30)),
        (6, prose("same id", 30)),
        (None, prose("no id", 30)),
        (-8, "雪 😀 \x00 é"),
    ]


def create_docs_df(spark, rows, extra_columns=()):
    """Create a ``doc_id``, ``text`` DataFrame, with optional extra columns to test name collisions."""
    return add_extra_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"), extra_columns
    )


def add_extra_columns(df, names):
    return df.select("*", *(lit("extra").alias(name) for name in names))


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )
    return str(data_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operators(df):
    return any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
