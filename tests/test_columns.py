"""Cleaning rules on small made-up rows, including nulls and malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.functions import columns as C
from ledgerline.plans import cleaning


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_name_case(spark):
    rows = [("mary-ann",), ("LEE",), ("o'neil",), ("ÅSA",), (" rADOR",), (None,)]
    assert _one(spark, C.title_case("n"), rows, "n string") == ["Mary-ann", "Lee", "O'neil", "Åsa", " Rador", None]
    assert _one(spark, C.lower_case("n"), rows, "n string") == ["mary-ann", "lee", "o'neil", "åsa", " rador", None]


def test_phone_formats(spark):
    rows = [("5550100123",), ("555010012",), ("555-010-0123",), ("55501",), (None,)]
    got = _one(spark, C.format_phone("p"), rows, "p string")
    assert got == ["(555)010-0123", "(555)010-012", "(555)-01-0-01", "(555)01-", None]
    assert _one(spark, C.format_local_phone("p"), [(5550123,), (555012,), (None,)], "p long") == [
        "(880)555-0123",
        "(880)555-012",
        None,
    ]


def test_address_and_zip(spark):
    rows = [("Elm Way", "12"), ("Elm Way", None), (None, None)]
    assert _one(spark, C.full_address("s", "a"), rows, "s string, a string") == ["Elm Way, 12", "Elm Way", ""]
    assert _one(spark, C.default_if_null("z"), [(None,), (7001,)], "z long") == ["99999", "7001"]
    zips = [(" 07001",), ("7001",), ("12345-6789",), (None,)]
    assert _one(spark, C.normalize_zip("z"), zips, "z string") == ["07001", "07001", "12345-6789", None]
    typed = [("7001",), (" 12345 ",), ("12345-6789",), ("N/A",), ("123",)]
    assert _one(spark, C.valid_zip("z"), typed, "z string") == ["07001", "12345", None, None, None]


def test_date_key_and_calendar_date(spark):
    rows = [(2020, 2, 4), (2020, None, 4), (2020, 2, 30), (2021, 13, 1), (2024, 2, 29)]
    schema = "y long, m long, d long"
    assert _one(spark, C.date_key("y", "m", "d"), rows, schema) == ["20200204", None, "20200230", "20211301", "20240229"]
    assert _one(spark, C.calendar_date("y", "m", "d"), rows, schema) == [
        dt.date(2020, 2, 4),
        None,
        None,
        None,
        dt.date(2024, 2, 29),
    ]


def test_money_and_type_folding(spark):
    assert _one(spark, C.money("v"), [(92.66,), (0.125,), (-3.0,), (None,)], "v double") == [
        Decimal("92.66"),
        Decimal("0.13"),
        Decimal("-3.00"),
        None,
    ]
    types = [("healthcare",), ("HEALTHCARE",), ("Healthcare",), (None,)]
    assert _one(spark, C.fold_type("t"), types, "t string") == ["Healthcare"] * 3 + [None]


def test_rate_pct(spark):
    got = _one(spark, C.rate_pct("a", "b"), [(3, 1), (0, 0), (0, 5)], "a long, b long")
    assert got == [75.0, None, 0.0]


def test_branch_and_customer_cleaning_keep_rows_and_other_columns(spark):
    branches = spark.createDataFrame(
        [(1, "Bank ", None, 7001, "5550100123", "2020-01-02T16:00:00.000-04:00", "extra")],
        "branch_code long, branch_name string, branch_state string, branch_zip long, branch_phone string, last_updated string, note string",
    )
    b = cleaning.clean_branches(branches).first()
    assert (b.branch_zip, b.branch_phone, b.branch_name, b.note) == ("7001", "(555)010-0123", "Bank ", "extra")
    assert cleaning.clean_branches(branches, pad_zip=True).first().branch_zip == "07001"
    customers = spark.createDataFrame(
        [(1, "o'neil", "LEE", "LEE", "Elm Way", None, 5550123)],
        "ssn long, first_name string, middle_name string, last_name string, street_name string, apt_no string, cust_phone long",
    )
    c = cleaning.clean_customers(customers).first()
    assert (c.first_name, c.middle_name, c.last_name, c.full_street_address, c.cust_phone) == (
        "O'neil",
        "lee",
        "LEE",
        "Elm Way",
        "(880)555-0123",
    )
    assert "street_name" not in c.asDict() and "apt_no" not in c.asDict()
    assert cleaning.clean_customers(customers, title_last_name=True).first().last_name == "Lee"


def test_loan_pages_parse_strictly(spark):
    # Made-up service replies: good, empty, cut short, not an array, a non-object element, an error.
    pages = spark.createDataFrame(
        [
            ("p1", dt.datetime(2023, 3, 1), 200, '[{"Application_ID":"LP1","credit_history":1,"Gender":null}]'),
            ("p1", dt.datetime(2023, 3, 2), 200, '[{"Application_ID":"LP9"}]'),
            ("p2", dt.datetime(2023, 3, 1), 200, "[]"),
            ("p3", dt.datetime(2023, 3, 1), 200, '[{"Application_ID":"LP3","Cr'),
            ("p4", dt.datetime(2023, 3, 1), 200, '{"Application_ID":"LP4"}'),
            ("p5", dt.datetime(2023, 3, 1), 200, '[{"Application_ID":"LP5"}, 7]'),
            ("p6", dt.datetime(2023, 3, 1), 503, '{"error":"service unavailable"}'),
        ],
        "page_url string, fetched_at timestamp, http_status int, body string",
    )
    apps = cleaning.loan_applications(pages).collect()
    assert [(a.application_id, a.credit_history, a.gender, a.married) for a in apps] == [("LP1", 1, None, None)]
    bad = {(r.page_url, r.reason) for r in cleaning.loan_page_quarantine(pages).collect()}
    assert bad == {("p3", "malformed"), ("p4", "malformed"), ("p5", "malformed"), ("p6", "status")}
