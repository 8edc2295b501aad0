"""Laboratory mappings: one header per lab order (``lab_head``), one row per
result (``lab_order``) and the ordered items and profiles
(``lab_order_service``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.dates import clock_time, formatted_timestamp
from carryover.functions.identifiers import an_or_vn
from carryover.functions.recode import LAB_FLAG_STATUS, LAB_FLAG_STATUS_DEFAULT, recode, yes_no
from carryover.functions.text import first_non_empty
from carryover.operators.joins import first_per_key
from carryover.operators.ranges import date_range, status_filter
from carryover.plans.recipes.common import (CANCELLED_ORDER, LAB_GROUP, VISIT_TIME, children_in_range,
                                            with_code, with_doctor_code, with_staff_login)
from carryover.plans.spec import Recipe, SequenceRule, TargetSpec, schema_of, table_or_empty
from carryover.reports.rollups import result_summary
from carryover.sources.tables import TableSource

VISIT_COLUMNS = ["t_visit_id", "f_visit_type_id", "visit_vn", "visit_hn", VISIT_TIME]


def orders_in_range(source: TableSource, lo, hi) -> DataFrame:
    orders = date_range(source.table("t_order"), "order_date_time", lo, hi)
    return status_filter(orders, "f_order_status_id", CANCELLED_ORDER)


def _one_per(df: DataFrame, key: str, value: str) -> DataFrame:
    return first_per_key(df, [key], [F.col(value).asc_nulls_last()])

# ------------------------------------------------------------------ lab_head


LAB_HEAD_SCHEMA = schema_of(
    "lab_order_number bigint, doctor_code string, lab_items_group_code string, vn string, "
    "hn string, order_date date, report_date date, reporter_name string, report_time string, "
    "confirm_specimen string, confirm_report string, department string, form_name string, "
    "order_time string, receive_date date, receive_time string, ward string, "
    "approve_staff string, lab_order_number_guid string, hos_guid string, "
    "order_department string, lab_perform_status_id string, hospital_department_id string, "
    "order_staff string, lab_receive string, receive_staff string, entry_datetime string, "
    "update_datetime string")


def lab_head_extract(source: TableSource, lo, hi) -> DataFrame:
    """Non-cancelled lab orders in range with their results summarised:
    latest result time, smallest recording staff, reported or not (an empty
    value counts as reported)."""
    orders = orders_in_range(source, lo, hi).filter(F.col("f_item_group_id") == LAB_GROUP)
    visits = source.table("t_visit", VISIT_COLUMNS)
    out = orders.join(visits, "t_visit_id", "inner")
    results = children_in_range(source.table("t_result_lab"), orders, "t_order_id", lo, hi)
    out = out.join(result_summary(results), ["t_order_id", "t_visit_id"], "left")
    items = table_or_empty(source, "b_item", ["b_item_id", "item_common_name", "f_item_lab_type_id"])
    out = out.join(_one_per(items, "b_item_id", "f_item_lab_type_id").select(
        "b_item_id", F.col("f_item_lab_type_id").alias("lab_items_group_code")), "b_item_id", "left")
    lis = table_or_empty(source, "t_lis_order", ["t_order_id", "lab_number"])
    lis = lis.groupBy("t_order_id").agg(F.min("lab_number").alias("lab_order_number_guid"))
    out = out.join(lis, "t_order_id", "left")
    reported = F.coalesce(F.col("__reported"), F.lit(False))
    verify = "order_verify_date_time"
    return out.select(
        F.col("order_staff_order").alias("__staff"), "lab_items_group_code",
        an_or_vn("f_visit_type_id", "visit_vn", VISIT_TIME).alias("vn"),
        F.col("visit_hn").alias("hn"), F.to_date(verify).alias("order_date"),
        F.to_date("result_time").alias("report_date"), F.col("result_staff").alias("reporter_name"),
        clock_time("result_time").alias("report_time"), F.lit("Y").alias("confirm_specimen"),
        yes_no(reported).alias("confirm_report"), F.col("order_service_point").alias("__dep"),
        F.lit("Old Lab").alias("form_name"), clock_time(verify).alias("order_time"),
        F.to_date(verify).alias("receive_date"), clock_time(verify).alias("receive_time"),
        F.when(F.col("f_visit_type_id") == "0", F.lit(None)).otherwise(F.col("t_visit_id")).alias("__ward"),
        F.col("result_staff").alias("__result_staff"), "lab_order_number_guid",
        F.col("t_order_id").alias("hos_guid"),
        F.when(reported, F.lit("2")).otherwise(F.lit("1")).alias("lab_perform_status_id"),
        F.lit("1").alias("hospital_department_id"), F.lit("Y").alias("lab_receive"),
        formatted_timestamp(verify).alias("entry_datetime"),
        formatted_timestamp(verify).alias("update_datetime"), verify)


def lab_head_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_doctor_code(missing, lookups, "__staff", "doctor_code")
    out = with_code(out, lookups, "__dep", "kskdepartment", "oldcode", "depcode", "department")
    out = out.withColumn("order_department", F.col("department"))
    out = with_code(out, lookups, "__ward", "ward", "hos_guid", "ward", "ward")
    out = with_staff_login(out, lookups, "__result_staff", "approve_staff")
    out = out.withColumn("receive_staff", F.col("approve_staff"))
    return with_staff_login(out, lookups, "__staff", "order_staff")


LAB_HEAD = Recipe(
    name="lab_head", group="visit",
    target=TargetSpec(name="lab_head", schema=LAB_HEAD_SCHEMA, key=("hos_guid",),
                      date_column="order_date"),
    extract=lab_head_extract, order=("hos_guid",), finish=lab_head_finish,
    sequences=(SequenceRule("lab_order_number", ("order_verify_date_time", "hos_guid")),),
    lookup_tables=("doctor", "officer", "kskdepartment", "ward"), range_column="order_date_time")

# ----------------------------------------------------------------- lab_order

LAB_ORDER_SCHEMA = schema_of(
    "lab_order_number bigint, lab_items_code string, lab_order_result string, staff string, "
    "confirm string, lab_items_name_ref string, specimen_code string, "
    "lab_items_sub_group_code string, order_type string, hos_guid string, laborder_date date, "
    "abnormal_result string, check_key string, lab_result_status string, "
    "entry_datetime string, update_datetime string, critical_result string, "
    "hos_guid_ext string, hn string, vn string")


def lab_order_extract(source: TableSource, lo, hi) -> DataFrame:
    """One row per result of non-cancelled orders in range."""
    orders = orders_in_range(source, lo, hi)
    visits = source.table("t_visit", VISIT_COLUMNS)
    results = source.table("t_result_lab").withColumnRenamed("b_item_id", "__result_item")
    out = orders.join(visits, "t_visit_id", "inner").join(results, ["t_order_id", "t_visit_id"], "inner")
    items = table_or_empty(source, "b_item", ["b_item_id", "item_common_name"])
    out = out.join(_one_per(items, "b_item_id", "item_common_name").select(
        F.col("b_item_id").alias("__result_item"), F.col("item_common_name").alias("__item_name")),
        "__result_item", "left")
    tests = table_or_empty(source, "b_item_lab_result", ["b_item_lab_result_id", "b_item_id",
                                                         "item_lab_result_name"])
    out = out.join(_one_per(tests, "b_item_lab_result_id", "b_item_id").select(
        "b_item_lab_result_id", F.col("b_item_id").alias("__test_item"),
        F.col("item_lab_result_name").alias("__test_name")), "b_item_lab_result_id", "left")
    sets = table_or_empty(source, "b_item_lab_set", ["b_item_lab_set_id", "b_item_id"])
    out = out.join(_one_per(sets, "b_item_id", "b_item_lab_set_id"), "b_item_id", "left")
    flag = F.col("result_lab_normal_flag")
    value = F.col("result_lab_value")
    # without the catalogue of tests, a result is told apart by the test itself
    has_tests = source.has("b_item_lab_result")
    code = first_non_empty("__test_item" if has_tests else "b_item_lab_result_id", "__result_item")
    return out.select(
        F.col("t_order_id").alias("__order"), code.alias("__items_code"),
        value.alias("lab_order_result"), F.col("user_record_id").alias("__staff"),
        yes_no(value.isNotNull() & (value != "")).alias("confirm"),
        first_non_empty("__test_name", "__item_name").alias("lab_items_name_ref"),
        code.alias("specimen_code"),
        F.when(F.col("b_item_id") == F.col("__result_item"), F.lit(None))
        .otherwise(F.col("b_item_lab_set_id")).alias("lab_items_sub_group_code"),
        F.lit("A").alias("order_type"), F.col("t_order_id").alias("hos_guid"),
        F.to_date("order_verify_date_time").alias("laborder_date"),
        F.when(flag.isin("L", "H"), F.lit("Y")).alias("abnormal_result"),
        F.lit(None).cast("string").alias("check_key"),
        recode(flag, LAB_FLAG_STATUS, LAB_FLAG_STATUS_DEFAULT).alias("lab_result_status"),
        formatted_timestamp("order_verify_date_time").alias("entry_datetime"),
        formatted_timestamp("record_date_time").alias("update_datetime"),
        F.when(flag.isin("LL", "HH"), F.lit("Y")).alias("critical_result"),
        F.col("result_lab_active").alias("hos_guid_ext"), F.col("visit_hn").alias("hn"),
        an_or_vn("f_visit_type_id", "visit_vn", VISIT_TIME).alias("vn"))


def lab_item_key(df: DataFrame, lookups: TableSource) -> DataFrame:
    """The result's item code as stored in the target (``lab_items``); the
    source's code when there is no such table."""
    return with_code(df, lookups, "__items_code", "lab_items", "hos_guid", "lab_items_code",
                     "lab_items_code", mode="null" if lookups.has("lab_items") else "keep")


def lab_order_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_code(missing, lookups, "__order", "lab_head", "hos_guid", "lab_order_number",
                    "lab_order_number")
    return with_staff_login(out, lookups, "__staff", "staff")


LAB_ORDER = Recipe(
    name="lab_order", group="visit",
    target=TargetSpec(name="lab_order", schema=LAB_ORDER_SCHEMA,
                      key=("hos_guid", "lab_items_code"), date_column="laborder_date"),
    extract=lab_order_extract, order=("hos_guid", "__items_code", "update_datetime"),
    finish=lab_order_finish, key_fields=("hos_guid", "__items_code"), translate_key=lab_item_key,
    lookup_tables=("lab_head", "lab_items", "doctor", "officer"),
    range_column="order_date_time", depends_on=("lab_head",))

# --------------------------------------------------------- lab_order_service

LAB_ORDER_SERVICE_SCHEMA = schema_of(
    "lab_order_service_id bigint, lab_order_number bigint, lab_order_type string, "
    "lab_code string, lab_name string, price decimal(18,4), opi_guid string, icode string, "
    "vn string, department string, hn string")


def lab_order_service_extract(source: TableSource, lo, hi) -> DataFrame:
    """Per non-cancelled order in range and resulted item: ``ITEM`` when the
    ordered item is the resulted item or has no lab set, else ``PROFILE``."""
    orders = orders_in_range(source, lo, hi)
    visits = source.table("t_visit", VISIT_COLUMNS)
    results = source.table("t_result_lab", ["t_order_id", "t_visit_id", "b_item_id"]) \
        .withColumnRenamed("b_item_id", "__result_item")
    out = orders.join(visits, "t_visit_id", "inner").join(results, ["t_order_id", "t_visit_id"], "inner")
    sets = table_or_empty(source, "b_item_lab_set", ["b_item_lab_set_id", "b_item_id"])
    out = out.join(_one_per(sets, "b_item_id", "b_item_lab_set_id"), "b_item_id", "left")
    items = table_or_empty(source, "b_item", ["b_item_id", "item_common_name"])
    names = _one_per(items, "b_item_id", "item_common_name")
    out = out.join(names.select(F.col("b_item_id").alias("__result_item"),
                                F.col("item_common_name").alias("__result_name")), "__result_item", "left")
    out = out.join(names.select("b_item_id", F.col("item_common_name").alias("__order_name")),
                   "b_item_id", "left")
    no_set = F.col("b_item_lab_set_id").isNull() | (F.col("b_item_lab_set_id") == "")
    item = (F.col("b_item_id") == F.col("__result_item")) | no_set
    rows = out.select(
        F.col("t_order_id").alias("__order"),
        F.when(item, F.lit("ITEM")).otherwise(F.lit("PROFILE")).alias("lab_order_type"),
        F.when(item, F.col("__result_item")).otherwise(F.col("b_item_lab_set_id")).alias("__code"),
        F.when(item, F.col("__result_name")).otherwise(F.col("__order_name")).alias("lab_name"),
        F.col("order_price").alias("price"), F.lit(None).cast("string").alias("opi_guid"),
        an_or_vn("f_visit_type_id", "visit_vn", VISIT_TIME).alias("vn"),
        F.col("order_service_point").alias("__dep"), F.col("visit_hn").alias("hn"),
        F.col("t_visit_id").alias("__visit"))
    return rows.distinct()


def lab_service_keys(df: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_code(df, lookups, "__order", "lab_head", "hos_guid", "lab_order_number",
                    "lab_order_number")
    return with_code(out, lookups, "__code", "lab_items", "hos_guid", "lab_items_code", "lab_code",
                     mode="null" if lookups.has("lab_items") else "keep")


def lab_order_service_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    out = with_code(missing, lookups, "__code", "s_drugitems", "oldcode", "icode", "icode")
    return with_code(out, lookups, "__dep", "kskdepartment", "oldcode", "depcode", "department")


LAB_ORDER_SERVICE = Recipe(
    name="lab_order_service", group="visit",
    target=TargetSpec(name="lab_order_service", schema=LAB_ORDER_SERVICE_SCHEMA,
                      key=("lab_order_number", "lab_code")),
    extract=lab_order_service_extract, order=("__visit", "__order", "__code"),
    finish=lab_order_service_finish, key_fields=("__order", "__code"),
    translate_key=lab_service_keys,
    sequences=(SequenceRule("lab_order_service_id", ("__visit", "__order", "__code")),),
    lookup_tables=("lab_head", "lab_items", "s_drugitems", "kskdepartment"),
    range_column="order_date_time", depends_on=("lab_head",))
