"""Customers linked to persons, and export files taken out again, on small made-up tables."""

import random
from collections import Counter

from saleskit.operators.linking import link_customers, smallest_connected
from saleskit.operators.typing import type_rows
from saleskit.plans import cleaning, jobs, withdrawal
from saleskit.schema import SEQ, TEXT_COLUMNS


def test_customers_are_linked_through_others(spark):
    rows = [
        (9, "Ann Lee", "ann@mail.com", "1 Elm St"),
        (7, "ann lee", None, "1 ELM ST"),  # as 9 but for case
        (7, None, "lee@mail.com", None),
        (3, "A. Lee", "lee@mail.com", "2 Oak St"),  # as 7 by email, so as 9 too
        (4, "Ann Lee", "LEE@mail.com", None),  # emails are compared exactly, and a missing address is equal to nothing
        (5, None, "no@form", None),
        (6, None, "no@form", None),
        (100, "Ann Lee", "ann@mail.com", "1 Elm St"),
        (None, "Ann Lee", "ann@mail.com", "1 Elm St"),
    ]
    df = spark.createDataFrame(rows, "customer_id int, customer_name string, email string, customer_address string")
    assert dict(link_customers(df).collect()) == {9: 3, 7: 3, 3: 3, 4: 4, 5: 5, 6: 6, 100: 100}
    assert link_customers(df.where("false")).collect() == []


def test_chains_and_stars_are_connected(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 60)
    links = [*zip(chain, chain[1:]), *[(2000, i) for i in range(2001, 2100)], (5000, 5000), (3000, 3001), (3001, 3000)]
    found = dict(smallest_connected(spark.createDataFrame(links, "x int, y int")).collect())
    want = {i: min(chain) for i in chain if i != min(chain)} | {i: 2000 for i in range(2001, 2100)} | {3001: 3000}
    assert found == want


def staged(spark, rows):
    """Rows (file, transaction, customer, name) with the other columns filled in."""
    other = {"purchase_date": "5/3/2024", "product_id": "1", "price": "2.00", "quantity": "1", "total_amount": "2.00"}
    full = [(i, f, *[{**other, "transaction_id": t, "customer_id": c, "customer_name": n}.get(k) for k in TEXT_COLUMNS]) for i, (f, t, c, n) in enumerate(rows)]
    return spark.createDataFrame(full, f"{SEQ} long, source_file string, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS))


def test_files_are_taken_out_of_table_and_rejects(spark, scratch):
    raw = staged(spark, [("a", "1", "5", "first"), ("b", "1", "5", "second"), ("a", "2", "5", "only"), ("a", "3", None, "reject"), ("b", "4", None, "reject"), (None, "6", "5", "no file")])
    jobs.tables.publish(spark.createDataFrame([], "source_file string"), jobs.WITHDRAWN, scratch)
    for files in (["a"], ["a"], ["A", "never loaded"], []):
        jobs.withdraw(spark, raw, files, scratch)
        assert {(r.transaction_id, r.customer_name) for r in spark.table(jobs.CLEANED).collect()} == {(1, "second"), (6, "no file")}
        assert [r.transaction_id for r in spark.table(jobs.REJECTS).collect()] == ["4"]
    jobs.withdraw(spark, raw, ["b"], scratch)
    assert [r.transaction_id for r in spark.table(jobs.CLEANED).collect()] == [6]


COPIES = [
    *[("a", "1", "5", "a first"), ("b", "1 ", "5", "b second"), ("b", "2", "5", "b first"), ("a", "2", "5", "a second")],
    *[("a", "3", "5", "only a"), ("a", "3", "5", "only a again"), (None, "4", "5", "no file"), ("a", "4", "5", "a later")],
    *[("a", None, "5", "no id in a"), ("b", None, "5", "no id in b"), (None, None, "5", "no id, no file")],
    *[("a", "5", None, "reject"), ("b", "5", "5", "good copy"), ("b", "6", "5", "good"), ("a", "6", None, "bad copy")],
]


def test_both_cleanings_of_a_withdrawal_share_typed_rows(spark, scratch, monkeypatch):
    raw = staged(spark, COPIES)
    raw.write.parquet(f"{scratch}/{jobs.STAGING}")
    typed = []
    for module in (cleaning, withdrawal):
        monkeypatch.setattr(module, "type_rows", lambda *given: typed.append(1) or type_rows(*given))
    found = jobs.withdraw_exports(spark, scratch, ["a", "never loaded"])
    assert len(typed) == 1
    rest = cleaning.Cleaning(cleaning.stage(raw.where("source_file IS NULL OR source_file != 'a'")))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, rest.cleaned.collect()))
    assert Counter(map(tuple, spark.table(jobs.REJECTS).collect())) == Counter(map(tuple, rest.rejects.collect()))


def test_first_copies_hold_the_survivors_of_all_files(spark):
    raw = staged(spark, COPIES)
    whole = cleaning.Cleaning(cleaning.stage(raw))
    for files in (["a"], ["a", "b"], ["A"], []):
        copies = withdrawal.first_copies(cleaning.stage(raw, (*TEXT_COLUMNS, "source_file")), files)
        found = cleaning.Survivors(withdrawal.first_loaded(copies, withdrawal.later_copies(copies)))
        assert Counter(map(tuple, found.cleaned.collect())) == Counter(map(tuple, whole.cleaned.collect()))
        assert Counter(map(tuple, found.rejects.collect())) == Counter(map(tuple, whole.rejects.collect()))
