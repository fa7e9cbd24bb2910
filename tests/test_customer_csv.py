"""Customer update files: header binding, CSV quoting, quarantine, upsert."""

import datetime as dt

from shoplens.plans.customers import merge_customers
from shoplens.sources.customer_csv import label_customer_lines, quarantined_lines, typed_customer_rows
from tests.helpers import table

HEADER_A = "customerid,name,address,citystatezip,birthdate,phone,timezone,lat,long"
HEADER_B = "phone,lat,long,customerid,timezone,name,birthdate,citystatezip,address"


def lines_frame(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def parse(spark, files):
    labelled = label_customer_lines(lines_frame(spark, files))
    return ({(r.file_name, r.line_no): r for r in typed_customer_rows(labelled).collect()},
            {(r.file_name, r.line_no): r.reason for r in quarantined_lines(labelled).collect()})


def test_binding_quoting_and_quarantine(spark):
    # Made-up customers for the test.
    files = {
        "customer-updates-0000001.csv": [
            HEADER_A,
            '7,"Pat ""PJ"" Quinn",1 Elm St,"Albany, NY 12207",1980-02-29,518-555-0101,America/New_York,42.6,-73.7',
            "",
            HEADER_A,
            "8,Lee Park,2 Oak St,Troy,,,America/New_York,,",
            "9,Too Few,3 Ash St",
            "x9,Bad Id,3 Ash St,Troy,1980-01-01,1,UTC,1,1",
            "10,Bad Day,3 Ash St,Troy,1981-02-29,1,UTC,1,1",
            "11,Bad Lat,3 Ash St,Troy,1981-02-01,1,UTC,north,1",
            "12,Bad Date Shape,3 Ash St,Troy,31/12/1990,1,UTC,1,1",
        ],
        "customer-updates-0000002.csv": [
            HEADER_B,
            '212-555-0199,40.7,-74.0,7,UTC, Pat Quinn ,,"New York, NY 10001","5 Main St, Apt 2"',
        ],
    }
    typed, bad = parse(spark, files)
    first = typed[("customer-updates-0000001.csv", 2)]
    assert (first.customerid, first.name, first.citystatezip, first.birthdate, first.lat) == (
        7, 'Pat "PJ" Quinn', "Albany, NY 12207", dt.date(1980, 2, 29), 42.6)
    empty = typed[("customer-updates-0000001.csv", 5)]
    assert (empty.birthdate, empty.phone, empty.lat, empty.long) == (None, None, None, None)
    second = typed[("customer-updates-0000002.csv", 2)]
    assert (second.customerid, second.name, second.address, second.phone) == (
        7, " Pat Quinn ", "5 Main St, Apt 2", "212-555-0199")
    assert bad == {
        ("customer-updates-0000001.csv", 6): "field_count",
        ("customer-updates-0000001.csv", 7): "bad_customerid",
        ("customer-updates-0000001.csv", 8): "bad_birthdate",
        ("customer-updates-0000001.csv", 9): "bad_lat",
        ("customer-updates-0000001.csv", 10): "bad_birthdate",
    }
    assert len(typed) == 3


def test_upsert_latest_wins_and_is_idempotent(spark):
    # Made-up customers for the test.
    base = table(spark, "customers", [
        {"customerid": 7, "name": "Old Name", "address": "a", "citystatezip": "c"},
        {"customerid": 8, "name": "Kept", "address": "a", "citystatezip": "c"}])
    files = {
        "customer-updates-0000002.csv": [HEADER_A, "7,Later,b,c,,,,,", "9,New,b,c,,,,,"],
        "customer-updates-0000001.csv": [HEADER_A, "7,Earlier,b,c,,,,,", "7,Earlier Again,b,c,,,,,"],
    }
    updates = typed_customer_rows(label_customer_lines(lines_frame(spark, files)))
    merged = merge_customers(base, updates)
    got = {r.customerid: (r.name, r.source) for r in merged.collect()}
    assert got == {7: ("Later", "updated"), 8: ("Kept", "base"), 9: ("New", "inserted")}
    again = {r.customerid: (r.name, r.source) for r in merge_customers(merged.drop("source"), updates).collect()}
    assert again == {7: ("Later", "updated"), 8: ("Kept", "base"), 9: ("New", "updated")}


def test_csv_source_round_trip(spark, tmp_path):
    from shoplens.sources.tables import SCHEMAS, csv_scan
    df = table(spark, "customers", [
        {"customerid": 1, "name": 'a "b", c', "address": "x", "citystatezip": "Troy, NY",
         "birthdate": dt.date(1970, 1, 2), "lat": 1.5}])
    df.select("long", "name", "customerid", "address", "citystatezip", "birthdate", "phone", "timezone",
              "lat").write.option("header", True).option("escape", '"').csv(str(tmp_path / "c"))
    back = csv_scan(spark, str(tmp_path / "c"), SCHEMAS["customers"])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def python_parse(rows):
    """Brute force: parse every update line with Python's csv module."""
    import csv
    import re
    headers = {r.file_name: r.line for r in rows if r.line_no == 1}
    out = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        if r.line_no == 1 or r.line.strip() == "" or r.line == headers[r.file_name]:
            continue
        fields = next(csv.reader([r.line]))
        if len(fields) != 9:
            continue
        rec = dict(zip(headers[r.file_name].split(","), [f if f != "" else None for f in fields]))
        if rec["customerid"] is None or not re.fullmatch(r"[+-]?\d+", rec["customerid"]):
            continue
        birth = rec["birthdate"]
        if birth is not None:
            try:
                birth = dt.date.fromisoformat(birth) if re.fullmatch(r"\d{4}-\d\d-\d\d", birth) else None
            except ValueError:
                birth = None
            if birth is None:
                continue
        if any(rec[c] is not None and not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", rec[c]) for c in ("lat", "long")):
            continue
        out[(r.file_name, r.line_no)] = (
            int(rec["customerid"]), rec["name"], rec["address"], rec["citystatezip"], birth, rec["phone"],
            rec["timezone"], None if rec["lat"] is None else float(rec["lat"]),
            None if rec["long"] is None else float(rec["long"]))
    return out


def test_parser_matches_python_csv_on_the_update_files(spark, data_root):
    from shoplens.sources.tables import load_tables
    for folder in ("sf0.01", "odd"):
        if not (data_root / folder).exists():
            continue
        t = load_tables(spark, str(data_root / folder), [])
        got = {(r.file_name, r.line_no): tuple(r)[2:]
               for r in typed_customer_rows(label_customer_lines(t.customer_csv_lines)).collect()}
        assert got == python_parse(t.customer_csv_lines.collect())


def test_upsert_matches_python_merge(spark, data_root):
    from shoplens.sources.tables import load_tables
    t = load_tables(spark, str(data_root / "sf0.01"), [])
    parsed = python_parse(t.customer_csv_lines.collect())
    latest = {}
    for key in sorted(parsed):
        latest[parsed[key][0]] = parsed[key]
    want = {r.customerid: (tuple(r), "base") for r in t.customers.collect()}
    for cid, values in latest.items():
        want[cid] = (values, "updated" if cid in want else "inserted")
    updates = typed_customer_rows(label_customer_lines(t.customer_csv_lines))
    got = {r.customerid: (tuple(r)[:9], r.source) for r in merge_customers(t.customers, updates).collect()}
    assert got == want


def test_long_and_inner_quotes(spark):
    """Made-up lines: a long quoted name, and a nickname in quotes inside a plain field."""
    from shoplens.sources.customer_csv import label_customer_lines
    from shoplens.sources.tables import CUSTOMER_COLUMNS
    long_name = "x" * 50_000
    rows = [("f.csv", 1, ",".join(CUSTOMER_COLUMNS)), ("f.csv", 2, f'1,"{long_name}"' + "," * 7),
            ("f.csv", 3, '2,Ann "Annie" Lee' + "," * 7), ("f.csv", 4, '3,"open' + "," * 7),
            ("f.csv", 5, f'4,"{long_name.replace("x", '""')}"' + "," * 7), ("f.csv", 6, '5,Loft 12" left' + "," * 7),
            ("f.csv", 7, '6,"a"b' + "," * 7), ("f.csv", 8, '7,"a ""b"", c"' + "," * 7)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.name, r.reason) for r in label_customer_lines(lines).collect()}
    assert got[2] == (long_name, None) and got[3] == ('Ann "Annie" Lee', None) and got[4][1] is not None
    assert got[5] == ('"' * 50_000, None) and got[6] == ('Loft 12" left', None)
    assert got[7][1] == "bad_quoting" and got[8] == ('a "b", c', None)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    from shoplens.sources.tables import csv_scan

    (tmp_path / "t.csv").write_text('sku,qty,price,day\n"A ""1""",2,1.5,2023-01-02\nB,30,2,2023-01-03\n')
    found = csv_scan(spark, str(tmp_path / "t.csv"))
    assert [t for _, t in found.dtypes] == ["string", "int", "double", "date"]
    assert found.orderBy("qty").first().sku == 'A "1"'
