"""Shared billing ids are divided as evenly as their links allow."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from lifecycle_analytics.operators.attribution import even_levels, shared_billing_attribution
from lifecycle_analytics.schemas import BILLING_INVOICES, COMPANY_IDENTIFIERS, CONVERSATION_COUNTS

DAY, LATER = dt.date(2023, 1, 1), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def brute_force(amounts, uses, payees):
    """The ids that press hardest on their companies set the highest level; the rest follows without them."""
    amounts, uses, levels = dict(amounts), dict(uses), {}
    while amounts:
        best = None
        for size in range(1, len(amounts) + 1):
            for ids in itertools.combinations(amounts, size):
                companies = {c for i in ids for c in payees[i] if c in uses}
                level = sum(amounts[i] for i in ids) / sum(uses[c] for c in companies)
                if best is None or level > best[0]:
                    best = level, ids, companies
        level, ids, companies = best
        levels |= dict.fromkeys(companies, level)
        amounts = {i: a for i, a in amounts.items() if i not in ids}
        uses = {c: u for c, u in uses.items() if c not in companies}
    return levels


def random_links(seed):
    rng = random.Random(seed)
    companies, ids = range(rng.randint(1, 7)), range(rng.randint(1, 7))
    payees = {i: rng.sample(companies, rng.randint(1, min(3, len(companies)))) for i in ids}
    linked = {c for found in payees.values() for c in found}
    return {i: rng.randint(1, 9999) for i in ids}, {c: rng.choice([1, rng.randint(1, 500)]) for c in linked}, payees


@pytest.mark.parametrize("seed", range(60))
def test_levels_match_brute_force(seed):
    amounts, uses, payees = random_links(seed)
    assert even_levels(amounts, uses, payees) == pytest.approx(brute_force(amounts, uses, payees))


def attribution(spark, links, use, amounts):
    """``links``: (company, billing id); ``use`` by company; ``amounts``: (invoice, billing id, amount)."""
    identifiers = spark.createDataFrame([(c, c, b) for c, b in links], COMPANY_IDENTIFIERS)
    conversations = spark.createDataFrame([(a, DAY, n, True, None, LATER) for a, n in use], CONVERSATION_COUNTS)
    invoices = spark.createDataFrame([(i, b, DAY, None if n is None else Decimal(n)) for i, b, n in amounts],
                                     BILLING_INVOICES)
    return {r.company_id: (r.invoiced, r.revenue)
            for r in shared_billing_attribution(identifiers, conversations, invoices).collect()}


def test_one_shared_id(spark):
    """Company 3 has more per use from its own id than the shared one could bring, so it gets nothing of that."""
    got = attribution(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (3, "own"), (4, "credit"), (5, " "), (6, None)],
                      [(1, 9), (2, 20), (2, 9), (2, -5), (2, None)],
                      [("i1", "a", 30), ("i1", "a", 30), ("i2", "a", 10), ("i3", "a", None), ("i4", "own", 50),
                       ("i5", "credit", -1), ("i6", " ", 7), ("i7", None, 7)])
    assert got == {1: (40, pytest.approx(10)), 2: (40, pytest.approx(30)), 3: (90, pytest.approx(50))}


def test_random_tables_match_brute_force(spark):
    """Many small networks side by side, with ids that stand alone and companies without use."""
    links, use, invoices, expected, full = [], [], [], {}, {}
    for seed in range(40):
        amounts, uses, payees = random_links(seed)
        levels = brute_force(amounts, uses, payees)
        for c, n in uses.items():
            use.append((100 * seed + c, n - 1))
            expected[100 * seed + c] = levels[c] * n / 100
        for i, amount in amounts.items():
            invoices.append((f"in_{seed}_{i}", f"cus_{seed}_{i}", Decimal(amount) / 100))
            links += [(100 * seed + c, f"cus_{seed}_{i}") for c in payees[i]]
            for c in payees[i]:
                full[100 * seed + c] = full.get(100 * seed + c, 0) + Decimal(amount) / 100
    got = attribution(spark, links, use, invoices)
    assert {c: r for c, (_, r) in got.items()} == pytest.approx(expected)
    assert {c: n for c, (n, _) in got.items()} == full


def test_empty_tables(spark):
    assert attribution(spark, [], [], []) == {}
