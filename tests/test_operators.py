"""Operators on small rows built here, checked against brute-force answers.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from carryover.operators import crosswalk, diagnose, joins, numbering, ranges, reconcile


def _order(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_order)


# ---------------------------------------------------------------- ranges

def test_date_range_whole_days(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 23, 59, 59)), (2, dt.datetime(2024, 2, 1)),
                                (3, None), (4, dt.datetime(2024, 1, 1))], "id int, t timestamp_ntz")
    assert rows(ranges.date_range(df, "t", "2024-01-01", "2024-01-31"), "id") == [(1,), (4,)]
    assert ranges.date_range(df, "t", "2024-01-01", None).count() == 4


def test_date_range_on_dates(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 1))], "id int, d date")
    assert rows(ranges.date_range(df, "d", "2024-01-01", "2024-01-31"), "id") == [(1,)]


def test_numeric_id_range(spark):
    df = spark.createDataFrame([("007",), ("11",), ("A7",), ("",), (None,), (" 7",)], "hn string")
    assert rows(ranges.numeric_id_range(df, "hn", 5, 10), "hn") == [("007",)]
    assert ranges.numeric_id_range(df, "hn", None, None).count() == 6


def test_dual_calendar_range(spark):
    df = spark.createDataFrame([(1, dt.datetime(2567, 3, 5, 10)), (2, dt.datetime(2024, 3, 5, 23)),
                                (3, dt.datetime(2024, 3, 6)), (4, dt.datetime(2567, 3, 6))],
                               "id int, t timestamp_ntz")
    assert rows(ranges.dual_calendar_range(df, "t", "2024-03-05", "2024-03-05"), "id") == [(1,), (2,)]


def test_status_filter_drops_null(spark):
    df = spark.createDataFrame([("3",), ("1",), (None,)], "s string")
    assert rows(ranges.status_filter(df, "s", "3"), "s") == [("1",)]


def test_require_fields(spark):
    df = spark.createDataFrame([(1, "", "x"), (2, " ", "x"), (3, "v", None), (4, "v", " \t"),
                                (5, "v", "J06")], "id int, k string, f string")
    assert rows(ranges.require_fields(df, "k", ["f"]), "id") == [(2,), (5,)]


def test_preset_bounds():
    assert ranges.preset_bounds("previous_month", "2024-03-15") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert ranges.preset_bounds("last7", "2024-03-15") == (dt.date(2024, 3, 9), dt.date(2024, 3, 15))


# ------------------------------------------------------------- reconcile

def test_missing_keys_types_and_nulls(spark):
    src = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k bigint, p string")
    tgt = spark.createDataFrame([("1", "a"), ("1", None)], "k string, p string")
    assert rows(reconcile.missing_keys(src, tgt, ["k", "p"]), "k", "p") == [(1, None), (2, "b")]
    assert rows(reconcile.missing_keys(src, tgt, ["k", "p"], null_safe=True), "k", "p") == [(2, "b")]


def test_dedupe_by_key_null_keys_equal(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "k string, o int")
    assert rows(reconcile.dedupe_by_key(df, ["k"], [F.col("o").asc()]), "k", "o") == [(None, 1), ("a", 3)]


def test_key_high_water(spark):
    df = spark.createDataFrame([("0000123",), ("99",), ("x9",), (None,)], "v string")
    assert reconcile.key_high_water(df, "v").first()["base"] == 123
    empty = spark.createDataFrame([], "v string")
    assert reconcile.key_high_water(empty, "v").first()["base"] == 0


def test_range_count_null_without_bound(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert reconcile.range_count(df, "d", None, "2024-01-01").first()["rows"] is None
    assert reconcile.range_count(df, "d", "2024-01-01", "2024-01-01").first()["rows"] == 1


# ------------------------------------------------------------- crosswalk

def lookup_table(spark):
    return spark.createDataFrame([("s1", "D1"), ("s1", "D0"), ("s2", None), ("", "E"), (None, "F"),
                                  ("s3", "D3")], "oldcode string, code string")


def test_lookup_modes(spark):
    df = spark.createDataFrame([(1, "s1"), (2, "x"), (3, ""), (4, None), (5, "s2")], "id int, s string")
    t = lookup_table(spark)
    plain = crosswalk.lookup(df, "s", t, "oldcode", "code", "v")
    keep = crosswalk.lookup(df, "s", t, "oldcode", "code", "v", mode="keep")
    default = crosswalk.lookup(df, "s", t, "oldcode", "code", "v", mode="default", default="999")
    assert rows(plain, "id", "v") == [(1, "D0"), (2, None), (3, None), (4, None), (5, None)]
    assert rows(keep, "id", "v") == [(1, "D0"), (2, "x"), (3, None), (4, None), (5, None)]
    assert rows(default, "id", "v") == [(1, "D0"), (2, "999"), (3, "999"), (4, "999"), (5, None)]
    assert plain.count() == df.count()


def test_lookup_chain_and_misses(spark):
    df = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "zz"), (4, "")], "id int, s string")
    hop2 = spark.createDataFrame([("D0", "Dr A"), ("D0", "Dr B")], "code string, name string")
    out = crosswalk.lookup_chain(df, "s", [(lookup_table(spark), "oldcode", "code"),
                                           (hop2, "code", "name")], "name", miss_flag="m")
    assert rows(out, "id", "name", "m") == [(1, "Dr A", None), (2, None, "s2"), (3, None, "zz"),
                                            (4, None, None)]


def test_lookup_list(spark):
    headers = spark.createDataFrame([("12, 15,,20", "H1"), ("15,30,,", "H0")], "oldcode string, no string")
    df = spark.createDataFrame([(1, "15"), (2, "1"), (3, "20"), (4, None)], "id int, k string")
    out = crosswalk.lookup_list(df, "k", headers, "oldcode", "no", "no")
    assert rows(out, "id", "no") == [(1, "H0"), (2, None), (3, "H1"), (4, None)]


def test_unmatched_report_counts_distinct(spark):
    a = spark.createDataFrame([("s1",), ("x",), ("x",), ("",), (None,), ("y",)], "s string")
    b = spark.createDataFrame([("s1",)], "s string")
    out = crosswalk.unmatched_report({"a": (a, "s"), "b": (b, "s")}, lookup_table(spark), "oldcode")
    assert rows(out, "lookup", "unmatched") == [("a", 2), ("b", 0)]


# ----------------------------------------------------------------- joins

def test_top1_join_nulls_ordering(spark):
    parent = spark.createDataFrame([("v1",), ("v2",)], "id string")
    child = spark.createDataFrame([("v1", "A", dt.datetime(2024, 1, 1, 9)), ("v1", "B", None),
                                   ("v1", "C", dt.datetime(2024, 1, 1, 8))], "id string, p string, t timestamp_ntz")
    last = joins.top1_join(parent, child, "id", "id", [F.col("t").desc_nulls_first()], {"p": "last"})
    first = joins.top1_join(parent, child, "id", "id", [F.col("t").asc_nulls_last()], {"p": "first"})
    assert rows(last, "id", "last") == [("v1", "B"), ("v2", None)]
    assert rows(first, "id", "first") == [("v1", "C"), ("v2", None)]


def test_asof_strictly_before_midnight(spark):
    probes = spark.createDataFrame([("a1", "p1", dt.datetime(2024, 3, 5, 15)),
                                    ("a2", "p2", dt.datetime(2024, 3, 5, 15)),
                                    ("a3", "p1", None)], "aid string, pid string, rec timestamp_ntz")
    visits = spark.createDataFrame([("v1", "p1", dt.datetime(2024, 3, 4, 23, 59)),
                                    ("v0", "p1", dt.datetime(2024, 3, 4, 23, 59)),
                                    ("v2", "p1", dt.datetime(2024, 3, 5, 0, 0)),
                                    ("v3", "p1", None), ("v4", "p2", dt.datetime(2024, 3, 5, 1))],
                                   "vid string, pid string, t timestamp_ntz")
    out = joins.asof_latest_before_day(probes, visits, "pid", F.to_date("rec"), "t", "vid", "visit")
    assert rows(out, "aid", "visit") == [("a1", "v1"), ("a2", None), ("a3", None)]


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    visits = [(f"v{i:03d}", f"p{rnd.randint(0, 3)}", base + dt.timedelta(hours=rnd.randint(0, 24 * 20)))
              for i in range(300)]
    probes = [(f"a{i:03d}", f"p{rnd.randint(0, 4)}", base + dt.timedelta(hours=rnd.randint(0, 24 * 22)))
              for i in range(100)]
    vdf = spark.createDataFrame(visits, "vid string, pid string, t timestamp_ntz")
    pdf = spark.createDataFrame(probes, "aid string, pid string, rec timestamp_ntz")
    got = dict(rows(joins.asof_latest_before_day(pdf, vdf, "pid", F.to_date("rec"), "t", "vid", "visit"),
                    "aid", "visit"))
    for aid, pid, rec in probes:
        cutoff = dt.datetime.combine(rec.date(), dt.time())
        cands = [(t, vid) for vid, p, t in visits if p == pid and t < cutoff]
        assert got[aid] == (max(cands)[1] if cands else None)


def test_role_self_join(spark):
    person = spark.createDataFrame([("1", "A", "2", None), ("2", "B", None, None)],
                                   "pid string, name string, father string, mother string")
    kids = spark.createDataFrame([("k1", "1"), ("k2", "9")], "kid string, pid string")
    out = joins.role_self_join(kids, person, "pid", {
        "self": ("pid", {"name": "name", "father": "__f"})})
    out = joins.role_self_join(out, person, "pid", {"father": ("__f", {"name": "father_name"})})
    assert rows(out, "kid", "name", "father_name") == [("k1", "A", "B"), ("k2", None, None)]


# ------------------------------------------------------------- numbering

def test_gapless_number_matches_row_number(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice(["d1", "d2", None]), rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(data, "id int, g string, t int")
    expected = {}
    for g in {d[1] for d in data}:
        members = sorted((t, i) for i, gg, t in data if gg == g)
        expected.update({i: n + 1 for n, (t, i) in enumerate(members)})
    for parts in (1, 3, 16):
        out = numbering.gapless_number(df, [F.col("t").asc(), F.col("id").asc()], "n",
                                       group=[F.col("g")], partitions=parts)
        assert dict(rows(out, "id", "n")) == expected


def test_running_number_is_gapless(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = numbering.gapless_number(df, [F.col("k").asc()], "n", partitions=5)
    got = rows(out, "k", "n")
    assert [n for _, n in got] == list(range(1, 1001))
    assert all(n == k + 1 for k, n in got)


def test_sequence_from_max_pads_without_cutting(spark):
    rows_df = spark.createDataFrame([("a",), ("b",)], "k string")
    tgt = spark.createDataFrame([("0000123",)], "n string")
    out = numbering.sequence_from_max(rows_df, tgt, "n", [F.col("k").asc()], "seq", pad=7)
    assert rows(out, "k", "seq") == [("a", "0000124"), ("b", "0000125")]
    tgt = spark.createDataFrame([("9999999",)], "n string")
    out = numbering.sequence_from_max(rows_df.limit(1), tgt, "n", [F.col("k").asc()], "seq", pad=7)
    assert rows(out, "seq") == [("10000000",)]


def test_duplicate_count_and_renumber(spark):
    df = spark.createDataFrame([(1, "0007"), (2, "0007"), (3, "0042"), (4, "000"), (5, None), (6, None)],
                               "r int, num string")
    numbered = numbering.duplicate_count(df, "num")
    out = numbering.renumber_duplicates(numbered.withColumnRenamed("r", "running"), "num", "running",
                                        "dup_count")
    assert rows(out, "running", "rcpno") == [(1, "9:1"), (2, "9:2"), (3, "99;42"), (4, "99;0"),
                                             (5, "9:5"), (6, "9:6")]


# ------------------------------------------------------------- diagnose

def test_error_template(spark):
    df = spark.createDataFrame([('Key (id)=(42) in "t1" row 7',), ("value 'abc' too long 12",)], "m string")
    assert sorted(r[0] for r in df.select(diagnose.error_template("m")).collect()) == \
        ['Key (…)=(…) in "…" row N', "value '…' too long N"]


def test_validate_and_group_reasons(spark):
    ref = spark.createDataFrame([("D1",)], "code string")
    df = spark.createDataFrame([("g1", None, "J06", "D1"), ("g2", "h", "J0612345", "XX"),
                                ("g3", "h", "A00", None), ("g4", None, None, None)],
                               "k string, hn string, icd string, doc string")
    checks = [diagnose.NotNull("hn"), diagnose.NotNull("icd"), diagnose.MaxLength("icd", 6),
              diagnose.ForeignKey("doc", ref, "code")]
    validated = diagnose.validate_rows(df, checks)
    first = dict(rows(validated.select("k", diagnose.first_violation()), "*"))
    assert first == {"g1": "not_null:hn", "g2": "length:icd", "g3": None, "g4": "not_null:hn"}
    grouped = {r["reason"]: (r["rows"], list(r["samples"]))
               for r in diagnose.group_reasons(validated, "k").collect()}
    assert grouped == {"not_null:hn": (2, ["g1", "g4"]), "not_null:icd": (1, ["g4"]),
                       "length:icd": (1, ["g2"]), "foreign_key:doc": (1, ["g2"]), "ok": (1, ["g3"])}


def test_first_and_last_by_time_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    times = [None, base, base + dt.timedelta(hours=1), base + dt.timedelta(hours=1, microseconds=5)]
    data = [(f"v{rnd.randint(0, 9)}", rnd.choice(["A", "B", "C", None]), rnd.choice(times))
            for _ in range(200)]
    child = spark.createDataFrame(data, "id string, p string, t timestamp_ntz")
    parent = spark.createDataFrame([(f"v{i}",) for i in range(12)], "id string")
    got = {r[0]: (r[1], r[2]) for r in joins.first_and_last_by_time(
        parent, child, "id", "id", "t", "p", "first", "last").collect()}

    def point_key(p):
        return (p is None, p or "")

    for i in range(12):
        rows_i = [(p, t) for v, p, t in data if v == f"v{i}"]
        if not rows_i:
            assert got[f"v{i}"] == (None, None)
            continue
        first = min(rows_i, key=lambda r: (r[1] is None, r[1] or base, point_key(r[0])))[0]
        last = min(rows_i, key=lambda r: (r[1] is not None, -(r[1] - base).total_seconds() if r[1] else 0,
                                          point_key(r[0])))[0]
        assert got[f"v{i}"] == (first, last)


def test_scan_query_binds_range(spark):
    from carryover.sources.tables import FrameTables, scan_query

    visits = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 2, 1))],
                                   "id int, d date")
    out = scan_query(FrameTables({"visits_for_scan": visits}),
                     "SELECT id FROM visits_for_scan WHERE d BETWEEN :lo AND :hi", ["visits_for_scan"],
                     lo=dt.date(2024, 1, 1), hi=dt.date(2024, 1, 31))
    assert [r[0] for r in out.collect()] == [1]


def test_sorted_list_text_is_binary_order(spark):
    from carryover.operators.aggregates import ordered_list_agg

    df = spark.createDataFrame([("h", "9"), ("h", "10"), ("h", None), ("n", None)], "k string, id string")
    out = dict(rows(ordered_list_agg(df, ["k"], "id", "ids"), "k", "ids"))
    assert out == {"h": "10,9", "n": None}


def test_result_summary_counts_empty_value_as_reported(spark):
    from carryover.reports.rollups import result_summary

    results = spark.createDataFrame(
        [("o1", "v1", "", "s2", dt.datetime(2024, 1, 1)), ("o1", "v1", None, "s1", None),
         ("o2", "v1", None, None, None)],
        "t_order_id string, t_visit_id string, result_lab_value string, user_record_id string, "
        "record_date_time timestamp_ntz")
    out = {r["t_order_id"]: (r["__reported"], r["result_staff"], r["result_time"])
           for r in result_summary(results).collect()}
    assert out == {"o1": (True, "s1", dt.datetime(2024, 1, 1)), "o2": (False, None, None)}


def test_null_links_spread_over_partitions(spark):
    people = spark.createDataFrame([(f"p{i}", f"name{i}", None if i % 10 else f"p{i + 1}")
                                    for i in range(2000)], "pid string, name string, father string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = joins.role_self_join(people, people, "pid", {"father": ("father", {"name": "father_name"})})
        assert "SortMergeJoin" in out._jdf.queryExecution().executedPlan().toString()
        tagged = out.select(F.spark_partition_id().alias("p"), "father")
        parts = tagged.filter(F.col("father").isNull()).select("p").distinct()
        assert parts.count() > 1
        assert out.count() == 2000
        assert out.filter(F.col("father_name").isNotNull()).count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rows_without_a_listed_code_spread_over_partitions(spark):
    orders = spark.range(2000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("order"))
    headers = spark.createDataFrame([("10,20", "h1"), ("30, 50", "h2")], "orders string, header string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = crosswalk.lookup_list(orders, "order", headers, "orders", "header", "header")
        rows = out.select(F.spark_partition_id().alias("part"), "id", "header").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r["id"]: r["header"] for r in rows if r["header"]} == {10: "h1", 20: "h1", 30: "h2", 50: "h2"}
    sizes = Counter(r["part"] for r in rows)
    assert len(rows) == 2000 and max(sizes.values()) < 1000


def test_rows_with_an_empty_code_spread_over_partitions(spark):
    orders = spark.range(2000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("").alias("usage"))
    usages = spark.createDataFrame([("10", "u1"), ("20", "u2"), ("", "none")], "usage string, code string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = crosswalk.lookup(orders, "usage", usages, "usage", "code", "code", miss_flag="miss")
        rows = out.select(F.spark_partition_id().alias("part"), "id", "usage", "code", "miss").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r["id"]: r["code"] for r in rows if r["code"]} == {10: "u1", 20: "u2"}
    assert {r["id"] for r in rows if r["miss"] is not None} == set(range(0, 2000, 10)) - {10, 20}
    assert sum(r["usage"] == "" for r in rows) == 1800
    sizes = Counter(r["part"] for r in rows)
    assert len(rows) == 2000 and max(sizes.values()) < 1000


def test_lookup_matches_brute_force_on_random_tables(spark):
    rnd = random.Random(21)
    codes = ["a", "b", "c", "", None]
    table = [(rnd.choice(codes), rnd.choice(["X", "Y", "Z", None])) for _ in range(12)]
    inputs = [(i, rnd.choice(codes + ["d"])) for i in range(40)]
    tdf = spark.createDataFrame(table, "oldcode string, code string")
    idf = spark.createDataFrame(inputs, "id int, s string")

    def expected(value, mode):
        hits = [c for o, c in table if value not in (None, "") and o == value]
        if hits:
            present = [c for c in hits if c is not None]
            return min(present) if present else None
        if mode == "keep":
            return value if value not in (None, "") else None
        if mode == "default":
            return "999"
        return None

    for mode in ("null", "keep", "default"):
        out = dict(rows(crosswalk.lookup(idf, "s", tdf, "oldcode", "code", "v", mode=mode,
                                         default="999"), "id", "v"))
        assert out == {i: expected(v, mode) for i, v in inputs}


def test_sample_keys_spells_out_nulls(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, None), (3, "a")], "k int, p string")
    out = rows(reconcile.sample_keys(df, ["k", "p"], 2), "rank", "label")
    assert out == [(1, "k=1, p=NULL"), (2, "k=2, p=b")]
