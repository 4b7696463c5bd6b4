"""The client directory against union-find, and the runs of failed sign-ins against a plain loop. All rows are made up."""

import datetime as dt
import random
import re
from decimal import Decimal

from packledger import schemas
from packledger.functions.linking import linked_groups
from packledger.operators.clients import client_directory, receivables_close, unbookable_reason
from packledger.operators.signin_attacks import signin_attacks
from packledger.plans.requests import checkpointer

from compare import rows
from test_merchandise import NOON, table


def roots(nodes, links):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {node: find(node) for node in parent}


def test_linked_groups_equal_union_find(spark):
    random.seed(5)
    chain = [(f"c{at:03}", f"c{at + 1:03}") for at in range(120)]
    hub = [("hub", f"h{at}") for at in range(200)]
    links = chain + hub + [(f"r{random.randint(0, 150)}", f"r{random.randint(0, 150)}") for _ in range(110)]
    random.shuffle(links)
    wanted = roots({node for link in links for node in link}, links)
    found = linked_groups(spark.createDataFrame([*links, (None, "x"), ("y", None)], "a string, b string"), checkpointer(spark)).collect()
    assert sorted(tuple(row) for row in found) == sorted((node, root) for node, root in wanted.items() if node != root)
    assert linked_groups(spark.createDataFrame([], "a string, b string"), checkpointer(spark)).collect() == []


def test_directory_equals_union_find(spark):
    random.seed(8)
    receipts = []
    for at in range(260):
        pick = lambda *odd: random.choice([*odd, None, str(random.randint(0, 90))])
        phone, name, shop = pick("", "n/a"), pick(" ", "\t"), pick("")
        receipts.append({
            "id": f"r{random.random():.12f}", "customer_phone": phone and random.choice([phone, f"+{phone[:1]} {phone[1:]}"]),
            "customer_name": name and f"{random.choice(['ANNA', ' anna'])}{name}" if name and name.strip() else name,
            "shop_name": shop, "total_amount": Decimal(random.randint(0, 50)), "paid_amount": Decimal(random.randint(0, 50)),
            "created_at": NOON + dt.timedelta(days=random.randint(0, 20)), "deleted_at": random.choice([None, None, NOON]),
        })
    clean = lambda text: (text or "").strip().lower()
    keys = {}
    for one in receipts:
        digits, pair = re.sub("[^0-9]", "", one["customer_phone"] or ""), (clean(one["customer_name"]), clean(one["shop_name"]))
        keys[one["id"]] = [key for key in (digits, pair) if key and all(key)]
    holders = {}
    for receipt, held in keys.items():
        for key in held:
            holders.setdefault(key, []).append(receipt)
    client = roots(keys, [(held[0], other) for held in holders.values() for other in held])
    groups = {}
    for one in receipts:
        groups.setdefault(client[one["id"]] if keys[one["id"]] else None, []).append(one)
    wanted = []
    for key, held in groups.items():
        held.sort(key=lambda one: (one["created_at"], one["id"]), reverse=True)
        standing = [one for one in held if not one["deleted_at"]]
        stored = lambda column, filled: key and next((one[column] for one in held if filled(one[column] or "")), None)
        wanted.append((
            key, len(held), Decimal(sum(one["total_amount"] for one in standing)), Decimal(sum(max(one["total_amount"] - one["paid_amount"], 0) for one in standing)),
            held[0]["created_at"], stored("customer_name", str.strip), stored("customer_phone", lambda text: re.search("[0-9]", text)), stored("shop_name", str.strip),
        ))
    found = client_directory(table(spark, schemas.RECEIPTS, receipts), checkpointer(spark))
    assert rows(found.collect()) == rows(wanted)
    assert client_directory(table(spark, schemas.RECEIPTS, []), checkpointer(spark)).collect() == []


def test_books_close_month_by_month(spark):
    day = lambda month, n=1: dt.datetime(2026, month, n)

    def receipt(key, made, billed, deposit, paid, paid_at=None, refunded=None):
        amounts = {"total_amount": billed, "deposit_amount": deposit, "paid_amount": paid}
        return {"id": key, "created_at": made, "paid_at": paid_at, "deleted_at": refunded, **{name: Decimal(value) for name, value in amounts.items()}}

    receipts = table(spark, schemas.RECEIPTS, [
        receipt("free", day(1), 0, 0, 0), receipt("open", day(2), 100, 30, 30), receipt("settled", day(2), 50, 0, 50, day(5)),
        receipt("refunded", day(2), 20, 5, 5, None, day(5)), receipt("early", day(5), 9, 0, 9, day(4)), receipt("undated", day(6), 9, 0, 9),
        receipt("late", day(6), 9, 0, 9, day(8), day(7)), receipt("over", day(6), 9, 0, 10, day(7)), receipt("turned", day(6), 9, 9, 9, None, day(5)),
    ])
    want = [(2, 0, 170, 35, 0, 135, 0), (3, 135, 0, 0, 0, 135, 0), (4, 135, 0, 0, 0, 135, 0), (5, 135, 0, 50, 15, 70, 1), (6, 70, 0, 0, 0, 70, 4)]
    assert rows(receivables_close(receipts).collect()) == rows((day(month).date(), *map(Decimal, money), aside) for month, *money, aside in want)
    reasons = {row["id"]: row["reason"] for row in unbookable_reason(receipts).where("reason IS NOT NULL").collect()}
    assert reasons == {
        "early": "paid before the sale", "undated": "payment without a date", "late": "paid after the refund",
        "over": "amounts out of order", "turned": "refunded before the sale",
    }


def test_runs_break_after_a_quarter_and_end_with_a_late_success(spark):
    """Failures exactly 15 minutes apart hold together; a microsecond more parts them."""
    quarter, tick = dt.timedelta(minutes=15), dt.timedelta(microseconds=1)
    start = NOON + dt.timedelta(minutes=7)
    attempts = [(start + at * quarter, " Anna", f"ip{at % 3}", False) for at in range(5)]
    last = attempts[-1][0]
    attempts += [(last + quarter, "ANNA ", "ip9", True)]
    second = last + quarter + tick
    attempts += [(second, "anna", "ip1", False)] * 4
    attempts += [(start, "ben", "ip1", False)] * 5 + [(start + quarter + tick, "ben", "ip5", True), (start - tick, "ben", "ip5", True)]
    numbered = [(at, *one) for at, one in enumerate(attempts)]
    frame = spark.createDataFrame([*numbered, *numbered], "event_id bigint, ts timestamp, username string, ip string, success boolean")
    checkpointer(spark)
    assert rows(signin_attacks(frame).collect()) == rows([
        ("account", "anna", start, last, 5, 3, True), ("account", "ben", start, start, 5, 1, False),
    ])
