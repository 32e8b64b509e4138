"""Tests for loading export files and upserting transaction deliveries."""

import json
import re
from datetime import datetime
from itertools import permutations
from xml.etree import ElementTree

import pytest

from featureloom.operators.cleaning import clean, get_first_with_promo_codes
from featureloom.plans.transactions import load_json_transactions, load_xml_transactions
from featureloom.schemas import DELIVERIES, EXPORT_RECORDS, TRANSACTIONS
from featureloom.session import session_settings
from featureloom.sources.datasets import read_dataset
from featureloom.sources.exports import read_export_folder
from featureloom.store.loading import ExportLoader, MergeReport, TransactionLedger
from tests.support import assert_same_rows, at, make_df, write_parquet

# Synthetic records, many of them intentionally malformed.
XML_BODIES = [
    None,
    "",
    "<transaction/>",
    '<transaction kind="sale" />',
    "<transaction>text only</transaction>",
    '<?xml version="1.0"?> <!-- first --> <transaction><amount>1</amount></transaction> <!-- x -->',
    "<transaction><amount> -12.50\n</amount><channel/><till>7</till></transaction>",
    "<transaction><Amount>n/a</Amount><CHANNEL>web</CHANNEL></transaction>",
    '<transaction><amount unit="eur">3</amount><other><amount>x</amount></other></transaction>',
    "<transaction><channel>a &amp; b &#233;<![CDATA[ <Tag> ]]></channel></transaction>",
    "<transaction><customer_id>007</customer_id><channel>null</channel></transaction>",
    "<transaction><metadata><promo> P </promo><items><item/><item>x</item></items></metadata>"
    "</transaction>",
    "<transaction><metadata><deal><promo>P</promo></deal><items/></metadata></transaction>",
    "<transaction><transaction_ts>2025-03-09 02:30:00.5</transaction_ts></transaction>",
    "<transaction><transaction_ts>2025-02-30 10:00:00</transaction_ts></transaction>",
    "<transaction><transaction_ts>2025-06-01</transaction_ts></transaction>",
    "<transaction><amount>1e3</amount></transaction>",
    "<transaction><amount>1</amount>",
    "<transaction><amount>1</Amount></transaction>",
    "<transaction><channel>&unknown;</channel></transaction>",
    "<transaction/>and more",
    "<transaction/><trailer/>",
    "<transaction></transaction><transaction></transaction>",
    "<transaction></transaction></record><record></transaction>",
    "<Transaction/>",
    "<transactions></transactions>",
    "<trailer><transaction/></trailer>",
]


def parse_xml_with_stdlib(body: str | None) -> tuple:
    """Return the expected load result for an XML record, using ElementTree as the reference."""
    rejected_row = ("rejected", *[None] * 7)
    try:
        root = ElementTree.fromstring(body or "")
        field_paths = [*TRANSACTIONS.names[:5], "metadata/promo"]
        transaction_id, customer_id, ts, amount, channel, promo = (
            root.findtext(path, "").strip() or None for path in field_paths
        )
        if ts and not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", ts):
            return rejected_row
        if root.tag != "transaction" or (
            amount and not re.fullmatch(r"-?\d+(\.\d+)?", amount)
        ):
            return rejected_row
        parsed_values = (ts and datetime.fromisoformat(ts), amount and float(amount))
    except (ElementTree.ParseError, ValueError):
        return rejected_row
    item_count = len(root.findall("metadata/items/item"))
    return (
        "loaded",
        transaction_id,
        customer_id,
        *parsed_values,
        channel,
        promo,
        item_count,
    )


def test_xml_loader_matches_stdlib_parser(spark, data_root, tmp_path):
    sample = read_dataset(
        spark, str(data_root / "sf0.01"), "transaction_files"
    ).collect()
    bodies = [row.body for row in sample if row.file_format == "xml"] + XML_BODIES
    records = [(i, "export.xml", "xml", body) for i, body in enumerate(bodies)]
    write_parquet(tmp_path / "transaction_files.parquet", EXPORT_RECORDS, records)
    expected = [(i, *parse_xml_with_stdlib(body)) for i, body in enumerate(bodies)]
    assert_same_rows(load_xml_transactions(spark, str(tmp_path)), expected)


def test_json_numbers_are_validated_and_extracted_from_raw_text(spark, tmp_path):
    # Synthetic records; the rejected ones are intentionally invalid.
    cases = {
        '{"amount": 1e3}': ("rejected", None, None),
        '{"amount": "1e3"}': ("rejected", None, None),
        '{"a": 1},"featureloom:end"': ("rejected", None, None),
        '{"a": 1},0]': ("rejected", None, None),
        '{"amount": 1' + "0" * 50 + "}": ("loaded", 1e50, None),
        '{"amount": -12.50, "n": "\\"1", "metadata": {"promo": 10.50}}': (
            "loaded",
            -12.5,
            "10.50",
        ),
        '{"metadata": {"promo": "5\\u00e9"}}': ("loaded", None, "5é"),
    }
    records = [(i, "export.json", "json", body) for i, body in enumerate(cases)]
    write_parquet(tmp_path / "transaction_files.parquet", EXPORT_RECORDS, records)
    loaded_df = load_json_transactions(spark, str(tmp_path)).orderBy("record_id")
    assert loaded_df.select("status", "amount", "promo").collect() == list(
        cases.values()
    )


def test_numeric_promo_codes_preserve_original_formatting(spark):
    codes = ["10.50", "1e3", "-0", "7310"]
    rows = [
        (f"t{i}", "c", datetime(2025, 6, 1), 1.0, "web", f'{{"promo": {code}}}')
        for i, code in enumerate(codes)
    ]
    transactions_df = make_df(spark, TRANSACTIONS, rows)
    for result in (
        clean(transactions_df),
        get_first_with_promo_codes(transactions_df, len(codes)),
    ):
        assert [
            row.promo_code for row in result.orderBy("transaction_id").collect()
        ] == codes


def test_loader_preserves_metadata_and_records_rejection_reasons(spark, folder):
    metadata_xml = (
        "<promo>P</promo><items><item><sku>a</sku><qty>2</qty></item></items>"
    )
    cases = {
        f"<transaction><metadata>{metadata_xml}</metadata></transaction>": None,
        None: "missing_body",
        "<transaction>": "malformed_record",
        "<transaction><amount>12,50</amount></transaction>": "invalid_amount",
        "<transaction><transaction_ts>9</transaction_ts></transaction>": "invalid_transaction_ts",
    }
    loader = ExportLoader(folder)
    records = [(i, "a.xml", "xml", body) for i, body in enumerate(cases)]
    loader.load(make_df(spark, EXPORT_RECORDS, records), "xml")
    (loaded_row,) = loader.transactions.read().collect()
    assert json.loads(loaded_row.metadata) == {
        "promo": "P",
        "items": [{"sku": "a", "qty": 2}],
    }
    assert_same_rows(
        loader.quarantine.read(), [(*row, cases[row[3]]) for row in records[1:]]
    )


def test_line_numbers_are_per_file_regardless_of_input_splits(spark, tmp_path):
    lines = [json.dumps({"transaction_id": f"t{i}"}) for i in range(1, 201)]
    (tmp_path / "a.json").write_text("\n".join(lines))
    (tmp_path / "b.json").write_text("\n".join(lines[:3]))
    (tmp_path / "c.xml").write_text("<transaction/>")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_export_folder(spark, str(tmp_path), "json").select(
            "record_id", "body"
        )
        assert_same_rows(records_df, [*enumerate(lines, 1), *enumerate(lines[:3], 1)])


def test_reloading_folder_ingests_only_new_files(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    (input_dir / "june").mkdir(parents=True)
    for name in ("june/a.json", "b.json"):
        (input_dir / name).write_text(
            '{"amount": 1}\n{"amount": 1}\n{"amount": "n/a"}\n'
        )
        load_json_transactions(spark, "", folder=str(input_dir), output=folder.path)
    loader = ExportLoader(folder / "exports")
    assert (loader.transactions.read().count(), loader.quarantine.read().count()) == (
        4,
        2,
    )


MONDAY = at("2025-10-27")
TUESDAY = at("2025-10-28")
EXISTING_ROWS = [
    ("kept", "a", MONDAY, 1.0),
    ("fixed", "a", MONDAY, 900.0),
    (None, "a", MONDAY, 2.0),
]
FIRST_DELIVERY = [
    ("fixed", "a", MONDAY, 90.0, None, None, MONDAY),
    ("new", "b", None, 5.0, None, None, MONDAY),
]
SECOND_DELIVERY = [
    ("fixed", None, None, 9.0, None, None, TUESDAY),
    (None, "b", None, 3.0, None, None, TUESDAY),
]


def test_merge_reports_affected_row_counts(spark, folder):
    ledger = TransactionLedger(folder)
    ledger.start_from(make_df(spark, TRANSACTIONS, EXISTING_ROWS))
    reports = [
        ledger.merge(make_df(spark, DELIVERIES, rows))
        for rows in (SECOND_DELIVERY, FIRST_DELIVERY, SECOND_DELIVERY)
    ]
    assert reports == [MergeReport(0, 1, 1), MergeReport(1, 0, 0), MergeReport(0, 0, 0)]


@pytest.mark.parametrize(
    "deliveries",
    [
        *permutations([FIRST_DELIVERY, SECOND_DELIVERY]),
        (SECOND_DELIVERY, FIRST_DELIVERY + SECOND_DELIVERY),
    ],
)
def test_merge_is_independent_of_delivery_order(spark, folder, deliveries):
    ledger = TransactionLedger(folder)
    ledger.start_from(make_df(spark, TRANSACTIONS, EXISTING_ROWS))
    for rows in deliveries:
        ledger.merge(make_df(spark, DELIVERIES, rows))
    assert_same_rows(
        ledger.read(),
        make_df(
            spark, DELIVERIES, [EXISTING_ROWS[0], FIRST_DELIVERY[1], SECOND_DELIVERY[0]]
        ),
    )
    assert_same_rows(ledger.quarantine.read().select("amount"), [(2.0,), (3.0,)])
