"""Declarations: what a target table accepts and how a mapping fills it."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from carryover.sources.tables import TableSource


@dataclass(frozen=True)
class TargetSpec:
    """Facts about a target table that Parquet does not carry.

    ``key`` is the diff key (the columns whose absence means "missing");
    ``unique_keys`` lists every unique constraint, the key included;
    ``lengths`` gives text column limits in code points; ``charset`` names
    the target encoding when it cannot hold all of Unicode; ``defaults`` are
    the values of columns that a source lacks; ``generated`` columns are
    computed by the target and never written.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    date_column: str | None = None
    not_null: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    charset: str | None = None
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated: tuple[str, ...] = ()

    @property
    def all_unique_keys(self) -> tuple[tuple[str, ...], ...]:
        keys = list(self.unique_keys)
        if self.key not in keys:
            keys.insert(0, self.key)
        return tuple(keys)


def copy_key(*, explicit: Sequence[str] = (), target_primary: Sequence[str] = (),
             source_primary: Sequence[str] = (), target_unique: Sequence[str] = (),
             source_unique: Sequence[str] = ()) -> tuple[str, ...]:
    """The key a same-named table is compared on: the first one declared, in
    the order of the arguments; empty if none is."""
    return tuple(explicit or target_primary or source_primary or target_unique or source_unique)


@dataclass(frozen=True)
class SequenceRule:
    """A surrogate number ``max(target column) + 1..n`` over the loaded rows."""

    column: str
    order: tuple[str, ...]
    pad: int | None = None


Extract = Callable[[TableSource, object, object], DataFrame]
Finish = Callable[[DataFrame, TableSource], DataFrame]


@dataclass(frozen=True)
class Recipe:
    """A mapped load from source tables to one target table.

    ``extract(source, lo, hi)`` returns candidate rows holding the diff key
    fields; ``order`` (column names, ``-name`` for descending) decides which
    row survives per key.  ``translate_key``
    (optional) applies lookups the key needs before the diff; it reads the key
    fields alone.  ``finish``
    computes every other target column on the missing rows only, so lookups
    touch only rows that will be written.  ``lookup_tables`` are target-side
    tables the mapping reads; a missing one leaves its columns NULL and is
    reported.
    """

    name: str
    group: str
    target: TargetSpec
    extract: Extract
    order: tuple[str, ...]
    finish: Finish
    key_fields: tuple[str, ...] | None = None
    translate_key: Finish | None = None
    sequences: tuple[SequenceRule, ...] = ()
    lookup_tables: tuple[str, ...] = ()
    range_column: str | None = None
    depends_on: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.key_fields or self.target.key


def table_or_empty(tables: TableSource, name: str, columns: Sequence[str]) -> DataFrame:
    """A table of the side, or an empty one with string columns when the side
    lacks it: optional child tables then contribute NULLs through left joins,
    and lookups through them give NULL."""
    if tables.has(name):
        return tables.table(name)
    spark = tables.spark
    schema = ", ".join(f"`{c}` string" for c in columns)
    # the limit tells Spark before it plans that joins with this table do nothing
    return spark.createDataFrame([], schema).limit(0)


lookup_or_empty = table_or_empty


_TYPES = {"string": StringType, "bigint": LongType, "int": IntegerType, "date": DateType,
          "timestamp_ntz": TimestampNTZType, "double": DoubleType}


def schema_of(ddl: str) -> StructType:
    """A StructType from ``name type, ...`` (string, bigint, int, date,
    timestamp_ntz, double, decimal(p,s)); usable before a session exists."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        data_type = DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[kind]()
        fields.append(StructField(name, data_type))
    return StructType(fields)


class LayeredTables(TableSource):
    """Tables from loaded targets first, then from a fallback side: lets a
    mapping look codes up in target tables that an earlier load of the same
    group filled."""

    def __init__(self, targets: Mapping[str, object], fallback: TableSource):
        self.spark = fallback.spark
        self.targets = targets  # shared: targets added later become visible
        self.fallback = fallback

    def has(self, name: str) -> bool:
        return name in self.targets or self.fallback.has(name)

    def _load(self, name: str) -> DataFrame:
        if name in self.targets:
            return self.targets[name].read()
        return self.fallback._load(name)


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Names to sort columns: ascending with NULLs last, or ``-name`` for
    descending with NULLs first (the PostgreSQL defaults)."""
    from pyspark.sql import functions as F

    out = []
    for name in order:
        if name.startswith("-"):
            out.append(F.col(name[1:]).desc_nulls_first())
        else:
            out.append(F.col(name).asc_nulls_last())
    return out
