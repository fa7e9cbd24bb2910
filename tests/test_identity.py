# Every customer, name, phone and address in this file is made up for the test.

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens.plans import identity
from tests.helpers import d, rows, table


def test_vanity_match_uses_second_token_only(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "name": "Robin Fitzgerald", "phone": "348-943-7253"},
        {"customerid": 2, "name": "Cher", "phone": "348-943-7253"},
        {"customerid": 3, "name": "Ann Marie Fitzgerald", "phone": "348-943-7253"},
        {"customerid": 4, "name": None, "phone": "348-943-7253"},
        {"customerid": 5, "name": "Robin Fitzgerald", "phone": None},
    ])
    assert rows(identity.vanity_phone_match(cust), "customerid") == [(1,)]


def test_terms_are_case_sensitive_untrimmed_substrings(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "name": "Maria Jones"}, {"customerid": 2, "name": "Joan Park"},
        {"customerid": 3, "name": None}, {"customerid": 4, "name": "Mark Smith"},
        {"customerid": 5, "name": "Markus Lee"},
    ])
    terms = spark.createDataFrame([("Jon",), ("Mark ",), ("Jon",)], "term string")
    assert rows(identity.customers_without_terms(cust, terms), "customerid") == [(2,), (5,)]


def test_terms_match_anywhere_in_the_name(spark):
    from shoplens.operators.relational import contains_none
    cust = table(spark, "customers", [{"customerid": i, "name": n} for i, n in
                                       enumerate(["Maria Jones", "Joan Park", "Mark Smith", "Markus", "Al"])])
    terms = spark.createDataFrame([("Jon",), ("Mark ",), ("l",)], "term string")
    assert rows(contains_none(cust, "name", terms, ["customerid"]), "customerid") == [(1,), (3,)]


def test_name_term_list_trims_and_keeps_case(spark):
    terms = spark.createDataFrame([(" Victor",), ("Victor",), ("jon",), ("Jon\t",), ("  ",)], "term string")
    assert rows(identity.name_term_list(terms)) == [("Jon",), ("Victor",), ("jon",)]


def test_anchor_lookup_requires_exactly_one(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "phone": "111"}, {"customerid": 2, "phone": "222"}, {"customerid": 3, "phone": "222"}])
    assert rows(identity.anchor_lookup(cust, "111"), "customerid") == [(1,)]
    for phone in ("999", "222"):
        with pytest.raises(PySparkException):
            identity.anchor_lookup(cust, phone).collect()


def test_birth_cohort_window(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "phone": "A", "citystatezip": "X", "birthdate": d("1951-06-21")},
        {"customerid": 2, "phone": "B", "citystatezip": "X", "birthdate": d("1951-06-22")},
        {"customerid": 3, "phone": "C", "citystatezip": "X", "birthdate": d("1963-07-22")},
        {"customerid": 4, "phone": "D", "citystatezip": "X", "birthdate": d("1951-07-23")},
        {"customerid": 5, "phone": "E", "citystatezip": "Y", "birthdate": d("1951-07-01")},
        {"customerid": 6, "phone": "F", "citystatezip": "X", "birthdate": d("1952-07-01")},
        {"customerid": 7, "phone": "G", "citystatezip": "X", "birthdate": None},
    ])
    got = rows(identity.birth_cohort_neighbors(cust, "A"), "customerid")
    assert got == [(2,), (3,)]


def test_namesakes_keep_sides_apart(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "name": "Al Bo", "phone": "1"}, {"customerid": 2, "name": "Al Bo", "phone": "2"},
        {"customerid": 3, "name": "Al Bo", "phone": "3"}, {"customerid": 4, "name": None},
        {"customerid": 5, "name": None}, {"customerid": 6, "name": "al bo"}])
    out = identity.namesake_pairs(cust)
    assert out.columns == ["name", "customerid", "phone", "citystatezip", "customerid_right",
                           "phone_right", "citystatezip_right"]
    assert rows(out, "customerid", "customerid_right", "phone_right") == [(1, 2, "2"), (1, 3, "3"), (2, 3, "3")]


def test_duplicate_candidates_reasons(spark):
    cust = table(spark, "customers", [
        {"customerid": 1, "name": "Dana Smith", "birthdate": d("1980-01-01"), "phone": "212-555-0100"},
        {"customerid": 2, "name": " dana  SMITH", "birthdate": d("1980-01-01"), "phone": "(212) 555-0100"},
        {"customerid": 3, "name": "Dana Smith", "birthdate": None, "phone": "2125550100"},
        {"customerid": 4, "name": "Dana Smith", "birthdate": d("1980-01-01"), "phone": "555-0100"},
    ])
    got = rows(identity.duplicate_customer_candidates(cust))
    assert got == [(1, 2, "both"), (1, 3, "phone"), (1, 4, "name_birthdate"), (2, 3, "phone"),
                   (2, 4, "name_birthdate")]


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_households_are_transitive(spark):
    # A chain linked alternately by phone and by address, plus a loner.
    cust = table(spark, "customers", [
        {"customerid": 10, "phone": "212-555-0001", "address": "1 A St", "citystatezip": "X"},
        {"customerid": 11, "phone": "2125550001", "address": "2 B St", "citystatezip": "X"},
        {"customerid": 12, "phone": "212-555-0002", "address": " 2 b st", "citystatezip": "x "},
        {"customerid": 13, "phone": "212-555-0002", "address": "3 C St", "citystatezip": "X"},
        {"customerid": 14, "phone": None, "address": "3 c st", "citystatezip": "X"},
        {"customerid": 15, "phone": "555-0002", "address": "9 Z St", "citystatezip": "X"},
    ])
    got = rows(identity.household_groups(cust))
    assert got == [(10, 10, 5), (11, 10, 5), (12, 10, 5), (13, 10, 5), (14, 10, 5)]


def test_households_match_union_find_on_dirty_data(spark, data_root, odd_dir):
    cust = spark.read.parquet(str(odd_dir / "customers.parquet"))
    got = {r.customerid: (r.household_id, r.size) for r in identity.household_groups(cust).collect()}
    recs = [r.asDict() for r in cust.collect()]
    import re
    keys = {}
    for r in recs:
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        if len(digits) == 10:
            keys.setdefault(("p", digits), []).append(r["customerid"])
        addr = (r["address"].strip().lower(), r["citystatezip"].strip().lower())
        keys.setdefault(("a",) + addr, []).append(r["customerid"])
    pairs = [(m[0], x) for m in keys.values() for x in m[1:]]
    comp = _components(pairs, [r["customerid"] for r in recs])
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    want = {n: (root, sizes[root]) for n, root in comp.items() if sizes[root] > 1}
    assert got == want and want


def test_stratified_sample_covers_every_large_city(spark, data_root):
    cust = spark.read.parquet(str(data_root / "sf0.01" / "customers.parquet"))
    sample = identity.stratified_customer_sample(cust, 0.1)
    per_city = {r.city: r["count"] for r in sample.groupBy("city").count().collect()}
    sizes = {r.city: r["count"] for r in cust.select(
        F.trim(F.substring_index("citystatezip", ",", 1)).alias("city")).groupBy("city").count().collect()}
    for city, n in sizes.items():
        if n >= 50:
            assert 0.05 * n <= per_city.get(city, 0) <= 0.2 * n
    assert sample.select("customerid").distinct().count() == sample.count()


def test_birthday_orders_and_leap_days(spark, bundle):
    from tests.helpers import ts
    cust = table(spark, "customers", [
        {"customerid": 1, "name": "Leap Day", "birthdate": d("1980-02-29")},
        {"customerid": 2, "name": "May Day", "birthdate": d("1990-05-01")},
        {"customerid": 3, "name": "No Date", "birthdate": None}])
    orders = table(spark, "store_orders", [
        {"orderid": 1, "customerid": 1, "ordered": ts("2021-02-28 10:00:00"), "items": 1},
        {"orderid": 2, "customerid": 1, "ordered": ts("2020-02-29 23:59:59"), "items": 1},
        {"orderid": 3, "customerid": 2, "ordered": ts("2022-05-01 00:00:00"), "items": 1},
        {"orderid": 3, "customerid": 2, "ordered": ts("2022-05-01 00:00:00"), "items": 1},
        {"orderid": 4, "customerid": 3, "ordered": ts("2022-05-01 00:00:00"), "items": 1}])
    got = rows(identity.birthday_buyers(bundle(customers=cust, store_orders=orders)), "customerid", "orderid")
    assert got == [(1, 2), (2, 3)]


def test_households_converge_on_a_long_chain(spark):
    # A made-up chain: i and i+1 share a phone when i is even, an address when odd.
    rows_ = []
    for i in range(60):
        phone = f"212-555-{(i // 2) * 2:04d}" if i % 2 == 0 else f"212-555-{((i - 1) // 2) * 2:04d}"
        addr = f"{(i + 1) // 2} Chain St"
        rows_.append({"customerid": 1000 - i, "phone": phone, "address": addr, "citystatezip": "X"})
    cust = table(spark, "customers", rows_)
    got = identity.household_groups(cust).collect()
    assert len(got) == 60
    assert {(r.household_id, r.size) for r in got} == {(941, 60)}


def test_pairs_of_a_common_name_are_dealt_over_tasks(spark, monkeypatch, capsys):
    from tests.helpers import plan_text
    monkeypatch.setattr(identity, "NAME_BLOCK", 4)
    monkeypatch.setattr(identity, "TASK_PAIRS", 20)
    people = table(spark, "customers", [{"customerid": n, "name": "Ann Lee" if n < 20 else f"Name {n}"} for n in range(25)])
    pairs = identity.namesake_pairs(people)
    assert "REPARTITION_BY_NUM" in plan_text(pairs, capsys)
    assert rows(pairs, "customerid", "customerid_right") == sorted(
        ((a, b) for a in range(20) for b in range(a + 1, 20)), key=str)


def test_both_sides_of_the_pairs_share_one_shuffle(spark, monkeypatch, capsys):
    from tests.helpers import plan_text
    monkeypatch.setattr(identity, "NAME_BLOCK", 4)
    monkeypatch.setattr(identity, "TASK_PAIRS", 20)
    # Customers 3 and 18 come twice; nobody is paired with a copy of themselves.
    ids = [*range(20), 3, 18]
    people = table(spark, "customers", [{"customerid": n, "name": "Ann Lee", "phone": str(n)} for n in ids]
                   + [{"customerid": 30, "name": "Bo Ray"}, {"customerid": 31, "name": None}, {"customerid": 32, "name": None}])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without adaptive execution the plan shows reused shuffles before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = identity.namesake_pairs(people)
        dealt = [line for line in plan_text(pairs, capsys).splitlines() if "REPARTITION_BY_NUM" in line]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1
    assert rows(pairs, "customerid", "phone", "customerid_right", "phone_right") == sorted(
        ((a, str(a), b, str(b)) for a in ids for b in ids if a < b), key=str)
