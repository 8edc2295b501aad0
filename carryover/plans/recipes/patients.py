"""Patient register mapping (``patient``): patients with a person row, their
address, parents, death and demographic codes, selected by an all-digit
patient-number range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.functions.identifiers import braced_guid, guid32, split_area_code
from carryover.operators.joins import first_per_key, role_self_join
from carryover.operators.ranges import numeric_id_range
from carryover.plans.spec import Recipe, TargetSpec, schema_of, table_or_empty
from carryover.sources.tables import TableSource

PATIENT_SCHEMA = schema_of(
    "hos_guid string, hn string, pname string, fname string, lname string, cid string, "
    "occupation string, citizenship string, birthday date, addrpart string, moopart string, "
    "tmbpart string, amppart string, chwpart string, po_code string, bloodgrp string, "
    "death string, deathday date, fathername string, fatherlname string, father_cid string, "
    "motherlname string, mother_cid string, marrystatus string, nationality string, "
    "religion string, sex string, educate string, oldcode string, hospital_department_id string")


def _code(source: TableSource, table: str, key: str, value: str, alias: str) -> DataFrame:
    t = table_or_empty(source, table, [key, value])
    return first_per_key(t, [key], [F.col(value).asc_nulls_last()]).select(
        F.col(key).alias(f"__{alias}_key"), F.col(value).alias(alias))


def _attach(df: DataFrame, codes: DataFrame, link: str, alias: str) -> DataFrame:
    return df.join(codes, df[link] == codes[f"__{alias}_key"], "left").drop(f"__{alias}_key")


def patient_extract(source: TableSource, lo, hi) -> DataFrame:
    """Patients with a person row; ``lo``/``hi`` bound the numeric patient
    number (no range, every patient)."""
    patients = numeric_id_range(source.table("t_patient"), "patient_hn",
                                int(lo) if lo is not None else None, int(hi) if hi is not None else None)
    person = source.table("t_person")
    out = patients.join(person, "t_person_id", "inner")
    out = role_self_join(out, person, "t_person_id", {
        "father": ("father_person_id", {"person_firstname": "fathername",
                                        "person_lastname": "fatherlname", "person_pid": "father_cid"}),
        "mother": ("mother_person_id", {"person_lastname": "motherlname", "person_pid": "mother_cid"}),
    })
    links = table_or_empty(source, "t_person_address", ["t_person_id", "t_address_id"])
    links = first_per_key(links, ["t_person_id"], [F.col("t_address_id").asc_nulls_last()])
    address = table_or_empty(source, "t_address", ["t_address_id", "house_no", "village_no",
                                                   "sub_district_id", "district_id", "province_id",
                                                   "postal_code"])
    out = out.join(links, "t_person_id", "left").join(
        first_per_key(address, ["t_address_id"], [F.col("house_no").asc_nulls_last()]),
        "t_address_id", "left")
    death = table_or_empty(source, "t_death", ["t_patient_id", "death_active", "death_date_time"])
    death = first_per_key(death, ["t_patient_id"], [F.col("death_date_time").desc_nulls_last()])
    out = out.join(death, "t_patient_id", "left")
    out = _attach(out, _code(source, "f_patient_prefix", "f_patient_prefix_id",
                             "patient_prefix_description", "pname"), "f_prefix_id", "pname")
    out = _attach(out, _code(source, "b_map_rp1853_nation", "f_patient_nation_id",
                             "r_rp1853_nation_id", "citizenship"), "f_patient_nation_id", "citizenship")
    out = _attach(out, _code(source, "f_patient_nation", "f_patient_nation_id",
                             "r_rp1853_nation_id", "nationality"), "f_patient_nation_id", "nationality")
    out = _attach(out, _code(source, "f_patient_blood_group", "f_patient_blood_group_id",
                             "patient_blood_group_description", "bloodgrp"),
                  "f_patient_blood_group_id", "bloodgrp")
    out = _attach(out, _code(source, "f_patient_marriage_status", "f_patient_marriage_status_id",
                             "r_rp1853_marriage_id", "marrystatus"),
                  "f_patient_marriage_status_id", "marrystatus")
    _, _, tmb = split_area_code(F.col("sub_district_id"))
    _, amp, _ = split_area_code(F.col("district_id"))
    chw, _, _ = split_area_code(F.col("province_id"))
    return out.select(
        braced_guid(guid32("patient", "patient_hn")).alias("hos_guid"),
        F.col("patient_hn").alias("hn"), "pname", F.col("person_firstname").alias("fname"),
        F.col("person_lastname").alias("lname"), F.col("person_pid").alias("cid"),
        F.col("f_patient_occupation_id").alias("occupation"), "citizenship",
        F.col("person_dob").alias("birthday"), F.col("house_no").alias("addrpart"),
        F.col("village_no").alias("moopart"), tmb.alias("tmbpart"), amp.alias("amppart"),
        chw.alias("chwpart"), F.col("postal_code").alias("po_code"), "bloodgrp",
        F.when(F.col("death_active") == "1", F.lit("Y")).otherwise(F.lit("N")).alias("death"),
        F.to_date("death_date_time").alias("deathday"),
        "fathername", "fatherlname", "father_cid", "motherlname", "mother_cid", "marrystatus",
        "nationality", F.col("f_patient_religion_id").alias("religion"),
        F.col("f_sex_id").alias("sex"), F.col("f_patient_education_type_id").alias("educate"),
        F.col("t_patient_id").alias("oldcode"), F.lit("1").alias("hospital_department_id"))


def patient_finish(missing: DataFrame, lookups: TableSource) -> DataFrame:
    return missing


PATIENT = Recipe(
    name="patient", group="master",
    target=TargetSpec(name="patient", schema=PATIENT_SCHEMA, key=("hn",)),
    extract=patient_extract, order=("oldcode",), finish=patient_finish,
    range_column="patient_hn")
