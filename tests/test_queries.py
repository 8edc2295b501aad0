"""Every query with reference SQL, compared with DuckDB over the same tables,
at scale 0.01 and on the small table set with nulls and repeated rows."""

from __future__ import annotations

import pytest

from carryover.reports import ( links,
                               quality)
from compare import duck


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


def test_scalar_pick_value_is_one_of_the_results(spark, sf001):
    picked = {r["t_order_id"]: r["value"] for r in links.scalar_pick_lab_value(spark, sf001).collect()}
    con = duck(sf001)
    values = {}
    for order, value in con.execute("SELECT t_order_id, result_lab_value FROM t_result_lab").fetchall():
        values.setdefault(order, set()).add(value)
    for order, value in picked.items():
        assert value is None and order not in values or value in values.get(order, {None})


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_patient_groups_equal_a_union_of_shared_values(spark, connections, dataset):
    folder, con = connections[dataset]
    rows = con.execute("SELECT t_patient_id, patient_hn, p.t_person_id, person_pid FROM t_patient p "
                       "LEFT JOIN t_person q ON p.t_person_id = q.t_person_id").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for patient, number, person, citizen in rows:
        for mark in (("n", (number or "").strip()), ("p", person), ("c", (citizen or "").strip())):
            if mark[1]:
                a, b = sorted((root(patient), root(seen.setdefault(mark, patient))))
                parent[b] = a
    sizes = {}
    for patient in parent:
        sizes[root(patient)] = sizes.get(root(patient), 0) + 1
    want = {(p, root(p), sizes[root(p)]) for p in parent if sizes[root(p)] > 1}
    got = [tuple(r) for r in quality.duplicate_patient_groups(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
