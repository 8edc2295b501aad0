"""Source data checks a migration needs before it loads: links that point
nowhere, visits keyed after later days were already loaded, and patient
records that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carryover.functions.text import trim_white_space
from carryover.operators.components import connected_components
from carryover.operators.discovery import find_links
from carryover.reports._common import tables

VISIT_TIME = "visit_begin_visit_time"

# (link name, child table, link column, parent table, parent key)
LINKS = (
    ("t_patient.t_person_id", "t_patient", "t_person_id", "t_person", "t_person_id"),
    ("t_person.father_person_id", "t_person", "father_person_id", "t_person", "t_person_id"),
    ("t_person.mother_person_id", "t_person", "mother_person_id", "t_person", "t_person_id"),
    ("t_visit.t_patient_id", "t_visit", "t_patient_id", "t_patient", "t_patient_id"),
    ("t_visit_payment.t_visit_id", "t_visit_payment", "t_visit_id", "t_visit", "t_visit_id"),
    ("t_visit_service.t_visit_id", "t_visit_service", "t_visit_id", "t_visit", "t_visit_id"),
    ("t_diag_icd10.diag_icd10_vn", "t_diag_icd10", "diag_icd10_vn", "t_visit", "t_visit_id"),
    ("t_order.t_visit_id", "t_order", "t_visit_id", "t_visit", "t_visit_id"),
    ("t_result_lab.t_order_id", "t_result_lab", "t_order_id", "t_order", "t_order_id"),
    ("t_billing_receipt.t_visit_id", "t_billing_receipt", "t_visit_id", "t_visit", "t_visit_id"),
    ("t_patient_appointment.t_patient_id", "t_patient_appointment", "t_patient_id", "t_patient",
     "t_patient_id"),
    ("ovst.oldcode", "ovst", "oldcode", "t_visit", "t_visit_id"),
)


def orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per link between tables: child rows, rows whose link is NULL or empty,
    and rows whose link matches no parent row (dangling).

    Child link values are first counted per distinct value (a partial
    aggregate, so a value on a third of the rows -- NULL included -- is one
    row per map task); only those counted values meet the parent keys."""
    t = tables(spark, source_dir)
    parts = []
    for name, child, column, parent, key in LINKS:
        values = t.table(child, [column]).groupBy(F.col(column).alias("__v")).agg(
            F.count(F.lit(1)).alias("__n"))
        keys = t.table(parent, [key]).distinct().select(F.col(key).alias("__v"),
                                                         F.lit(True).alias("__found"))
        joined = values.join(keys, "__v", "left")
        empty = F.col("__v").isNull() | (F.col("__v") == "")
        parts.append(joined.groupBy().agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(empty, F.col("__n"))), F.lit(0)).alias("null_links"),
            F.coalesce(F.sum(F.when(~empty & F.col("__found").isNull(), F.col("__n"))), F.lit(0))
            .alias("dangling_links"))
            .select(F.lit(name).alias("link"), "child_rows", "null_links", "dangling_links"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS link, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE c.{column} IS NULL OR c.{column} = '') AS null_links, "
    f"count(*) FILTER (WHERE c.{column} <> '' AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS dangling_links FROM {child} c"
    for name, child, column, parent, key in LINKS)


def late_keyed_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit day: visits, and visits keyed late -- whose id is larger than
    the smallest id of some later day, so a day-by-day load that already ran
    past that later day missed them.  Days with late visits need a rerun."""
    visits = tables(spark, source_dir).table("t_visit", ["t_visit_id", VISIT_TIME]).filter(
        F.col(VISIT_TIME).isNotNull())
    visits = visits.select(F.to_date(VISIT_TIME).alias("day"),
                           F.col("t_visit_id").try_cast("decimal(38,0)").alias("__id"))
    per_day = visits.groupBy("day").agg(F.min("__id").alias("__min"))
    # One row per calendar day: a bounded table, so one ordered window is cheap.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_day.select("day", F.min("__min").over(later).alias("__later_min"))
    return (visits.join(F.broadcast(bounds), "day")
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("visits"),
                F.count_if(F.col("__later_min").isNotNull() & (F.col("__id") > F.col("__later_min")))
                .alias("late_keyed")))


LATE_KEYED_VISITS_SQL = r"""
WITH v AS (SELECT CAST(visit_begin_visit_time AS DATE) AS day, TRY_CAST(t_visit_id AS DECIMAL(38,0)) AS id
           FROM t_visit WHERE visit_begin_visit_time IS NOT NULL),
d AS (SELECT day, min(id) AS m FROM v GROUP BY day),
b AS (SELECT day, min(m) OVER (ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min FROM d)
SELECT v.day, count(*) AS visits, count(*) FILTER (WHERE b.later_min IS NOT NULL AND v.id > b.later_min) AS late_keyed
FROM v JOIN b ON v.day = b.day GROUP BY v.day
"""


def duplicate_patient_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient records that belong to one person, with the smallest id of
    their group and its size.

    Records are linked by a shared patient number, person record or citizen
    id, also through other records.  Empty values link nothing."""
    t = tables(spark, source_dir)
    patients = t.table("t_patient", ["t_patient_id", "t_person_id", "patient_hn"])
    people = t.table("t_person", ["t_person_id", "person_pid"])
    marks = {"number": trim_white_space("patient_hn"), "person": F.col("t_person_id"),
             "citizen": trim_white_space("person_pid")}
    values = patients.join(people, "t_person_id", "left").select("t_patient_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in marks.items()])).alias("mark")
    ).select("t_patient_id", "mark.*").filter("value <> ''")
    # every record points at the first one with its value, so a value shared by many makes few links
    first = (values.groupBy("kind", "value").agg(F.min("t_patient_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    found = connected_components(values.join(first, ["kind", "value"]), "t_patient_id", "first")
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.count("*").alias("records"))
    return members.join(sizes, "root").select(
        F.col("node").alias("t_patient_id"), F.col("root").alias("group_id"), "records")


#: Tables whose first column identifies their rows, and the others.
KEYED_TABLES = ("t_person", "t_patient", "t_visit", "t_visit_payment", "t_diag_icd10", "t_order", "t_billing_receipt",
                "t_patient_appointment", "t_order_drug", "b_item_drug_code", "t_visit_vital_sign",
                "t_visit_physical_exam", "doctor", "ovst")
OTHER_TABLES = ("t_visit_service", "t_result_lab")


def find_table_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that point at other tables, found from the data alone, and how
    many of their values match no row there.  A migration needs these links
    where the source declares none."""
    t = tables(spark, source_dir)
    return find_links({n: t.table(n) for n in (*KEYED_TABLES, *OTHER_TABLES)}, KEYED_TABLES).select(
        "child_table", "child_column", "parent_table", "values", "broken_values", "broken_rows")
