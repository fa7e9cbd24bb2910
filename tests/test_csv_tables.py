"""Tables read from CSV without a schema keep their values and get the right types."""

import datetime as dt

import pytest

from shoplens.sources.csv_tables import load_csv_tables


def write(folder, name, *files):
    (folder / f"{name}.csv").mkdir()
    for i, text in enumerate(files):
        (folder / f"{name}.csv" / f"part-{i}.csv").write_text(text, newline="")


def test_values_and_kinds(spark, tmp_path):
    write(tmp_path, "products", 'sku,desc,wholesale_cost,dims_cm\nA1,"Two\nlines, ""quoted""", 1,1|2|3\nb2, spaced ,2,\n',
          'sku,desc,wholesale_cost,dims_cm\nC3,"a\r\nb",3,""\n')
    write(tmp_path, "order_items", "orderid,sku,qty,unit_price\n1,,3000000000,1.50\n2,,-4,NaN\n2,,,-Infinity\n")
    write(tmp_path, "store_orders", "orderid,customerid,ordered,shipped,items,total\n"
          "1,007,2023-01-02T03:04:05.000,2023-01-02,99999999999999999999,1e3\n2,x,2024-02-29 00:00,2023-02-29,1,\n")
    write(tmp_path, "name_terms", 'Jon\n" Al "\nJon\n')
    report = load_csv_tables(spark, str(tmp_path), ["products", "order_items", "store_orders", "name_terms"])
    assert {(r.table_name, r.column_name): (r.kind, r.n_rows, r.n_nulls) for r in report.collect()} == {
        ("products", "sku"): ("string", 3, 0), ("products", "desc"): ("string", 3, 0),
        ("products", "wholesale_cost"): ("string", 3, 0), ("products", "dims_cm"): ("string", 3, 2),
        ("order_items", "orderid"): ("integer", 3, 0), ("order_items", "sku"): ("string", 3, 3),
        ("order_items", "qty"): ("integer", 3, 1), ("order_items", "unit_price"): ("number", 3, 0),
        ("store_orders", "orderid"): ("integer", 2, 0), ("store_orders", "customerid"): ("string", 2, 0),
        ("store_orders", "ordered"): ("timestamp", 2, 0), ("store_orders", "shipped"): ("string", 2, 0),
        ("store_orders", "items"): ("integer", 2, 0), ("store_orders", "total"): ("number", 2, 1),
        ("name_terms", "term"): ("string", 3, 0)}
    assert {r.sku: r.desc for r in spark.table("products").collect()} == {
        "A1": 'Two\nlines, "quoted"', "b2": " spaced ", "C3": "a\r\nb"}
    assert {r.qty for r in spark.table("order_items").collect()} == {3_000_000_000, -4, None}
    assert spark.table("store_orders").where("orderid = 1").first().ordered == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert sorted(r.term for r in spark.table("name_terms").collect()) == [" Al ", "Jon", "Jon"]


def test_one_table_by_name(spark, tmp_path):
    write(tmp_path, "name_terms", "")
    assert [tuple(r) for r in load_csv_tables(spark, str(tmp_path), "name_terms").collect()] == [
        ("name_terms", "term", "string", 0, 0)]
    with pytest.raises(KeyError):
        load_csv_tables(spark, str(tmp_path), ["name_terms", "typo"])
