"""Connected components agree with a brute-force union-find."""

import random

import pytest

from lifecycle_analytics import schemas
from lifecycle_analytics.operators.linking import billing_linked_company_groups


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for company, account, billing in rows:
        if company is None:
            continue
        parent.setdefault(company, company)
        for key in (("a", account) if account is not None else None,
                    ("b", billing) if billing and billing.strip(" ") else None):
            if key is not None:
                if key in owners:
                    union(company, owners[key])
                else:
                    owners[key] = company
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def _random_bridge(seed, n):
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        rows.append((c, c if rng.random() < 0.9 else None,
                     f"cus_{rng.randrange(n)}" if rng.random() < 0.5 else None))
    # a long chain: company k shares an account with company k + 1
    rows += [(1000 + k, 5000 + k, None) for k in range(12)]
    rows += [(1001 + k, 5000 + k, None) for k in range(12)]
    rows += [(None, 1, "cus_1"), (7, None, None), (7, None, None), (3, None, "")]
    rows += [(2000 + k, None, "cus_hot") for k in range(5)]
    rows += [(3000 + k, None, " " * (k % 3)) for k in range(5)]   # blank billing ids link nothing
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_union_find(spark, seed):
    rows = _random_bridge(seed, 60)
    df = spark.createDataFrame(rows, schemas.COMPANY_IDENTIFIERS)
    got = {r.company_id: (r.group_id, r.group_size)
           for r in billing_linked_company_groups(df).collect()}
    assert got == union_find_groups(rows)
