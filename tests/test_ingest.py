"""Tests for CSV ingestion. All records are synthetic, and many are deliberately malformed."""

import csv
import io
import itertools
from collections import Counter

import pytest
from criticlens.jobs import ingest
from criticlens.sources.tables import read_table
from tests.support import make_dataframe, review, stopping_at, write_table

FIELDS = list(review())[:8]
CHARACTERS = ('"', ",", "\n", "\r", "\\", " ", "#", "é", "\t")
VALUES = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in itertools.product(CHARACTERS, repeat=size)
] + [
    "null",
    "\\N",
    "😴" * 20_000,
    'x,"y"\n' * 3000,
    '""a""',
    "a\uffffb",
    "a\0b",
    "\ufeffa",
]


def to_csv(header: list[str], records: list, line_end: str = "\n") -> str:
    lines = []
    for record in [header, *records]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def row_counter(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def parse_valid_records(deliveries) -> Counter:
    valid_counts = Counter()
    for delivery in deliveries.collect():
        for record in list(csv.reader(io.StringIO(delivery.csv_text, "")))[1:]:
            if len(record) == 8 and record[2].lower() in ("true", "false"):
                fields = [field or None for field in record]
                fields[2] = record[2].lower() == "true"
                valid_counts[(delivery.file_name, *fields)] += 1
    return valid_counts


def make_deliveries(spark, **texts: str):
    rows = [{"file_name": name, "csv_text": text} for name, text in texts.items()]
    return make_dataframe(spark, "review_deliveries", rows)


def test_deliveries_match_python_csv_reader(spark, warehouse, data_dir):
    edge_cases = [[value, value, "tRuE", "", "", "", value, value] for value in VALUES]
    invalid = [
        ["x"] * 7,
        ["x", "", "true", *[""] * 6],
        ["x", "", " true", *[""] * 5],
        [""] * 8,
        [" "],
    ]
    deliveries = read_table(spark, data_dir, "review_deliveries").unionByName(
        make_deliveries(
            spark,
            lf=to_csv(FIELDS, [*invalid, [], *edge_cases]),
            crlf=to_csv(FIELDS, [*edge_cases, [], edge_cases[0]], "\r\n").removesuffix(
                "\r\n"
            ),
            header=to_csv(FIELDS, []),
            empty="",
        )
    )
    assert row_counter(
        ingest.ingest_deliveries(warehouse, deliveries)
    ) == parse_valid_records(deliveries)
    quarantined = warehouse.read("quarantined_records").where("file_name = 'lf'")
    assert dict(quarantined.groupBy("problem").count().collect()) == {
        "field_count": 3,
        "bad_flag": 2,
    }


def test_ingestion_is_idempotent_after_interrupted_write(spark, warehouse):
    text = to_csv(FIELDS, [["m", "Ada", "true", *"abcde"], ["short"]])
    ingest.ingest_deliveries(warehouse, make_deliveries(spark, first=text))
    df = make_deliveries(spark, first=text, second=text)
    with stopping_at(warehouse.table("delivered_reviews")):
        ingest.ingest_deliveries(warehouse, df)
    for _ in range(2):
        assert row_counter(
            ingest.ingest_deliveries(warehouse, df)
        ) == parse_valid_records(df)
    assert warehouse.read("quarantined_records").count() == 2
