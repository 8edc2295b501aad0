"""Diagnosis: why the target would refuse rows, without touching it.

Declared constraints become expressions evaluated on every candidate row
(not-null, length, type) or joins (foreign keys, uniqueness).  Each row gets
an array of violations; grouping them gives counts and a few sample keys per
reason.  Refusal messages from elsewhere can be reduced to templates so like
errors group together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carryover.functions.text import trim_white_space
from carryover.operators.joins import left_join_spreading_nulls


@dataclass(frozen=True)
class NotNull:
    column: str

    @property
    def reason(self) -> str:
        return f"not_null:{self.column}"


@dataclass(frozen=True)
class MaxLength:
    column: str
    length: int

    @property
    def reason(self) -> str:
        return f"length:{self.column}"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    ref: DataFrame
    ref_column: str

    @property
    def reason(self) -> str:
        return f"foreign_key:{self.column}"


@dataclass(frozen=True)
class WholeNumber:
    """Text holding a whole number, with an optional sign."""

    column: str

    @property
    def reason(self) -> str:
        return f"type:{self.column}"


@dataclass(frozen=True)
class NumberRange:
    """A whole number in text lies within both bounds; other text passes."""

    column: str
    low: int
    high: int

    @property
    def reason(self) -> str:
        return f"range:{self.column}"


@dataclass(frozen=True)
class CalendarDate:
    """Text holding a real date ``yyyy-MM-dd``, alone or with a time ``HH:mm:ss``."""

    column: str

    @property
    def reason(self) -> str:
        return f"type:{self.column}"


@dataclass(frozen=True)
class Unique:
    """No row of ``existing`` has the same values, nor, with ``among_rows``,
    another of the rows checked."""

    columns: tuple[str, ...]
    existing: DataFrame | None = None
    among_rows: bool = True

    @property
    def reason(self) -> str:
        return "unique:" + ",".join(self.columns)


Constraint = NotNull | MaxLength | WholeNumber | NumberRange | CalendarDate | ForeignKey | Unique

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _is_bad_text(c: WholeNumber | NumberRange | CalendarDate) -> Column:
    text = trim_white_space(c.column)
    if isinstance(c, WholeNumber):
        bad = ~text.rlike(WHOLE_NUMBER)
    elif isinstance(c, NumberRange):
        # more digits than a decimal holds are out of any range
        inside = F.coalesce(text.try_cast("decimal(38,0)").between(c.low, c.high), F.lit(False))
        bad = text.rlike(WHOLE_NUMBER) & ~inside
    else:
        bad = ~text.rlike(DATE_TEXT) | F.substring(text, 1, 10).try_cast("date").isNull()
    return F.coalesce(bad & text.isNotNull(), F.lit(False))


def validate_rows(df: DataFrame, constraints: Sequence[Constraint],
                  out: str = "violations") -> DataFrame:
    """Add ``out``: array of (reason, field) structs, in constraint order."""
    cur = df
    checks: list[Column] = []
    for i, c in enumerate(constraints):
        flag = f"__bad{i}"
        if isinstance(c, NotNull):
            cur = cur.withColumn(flag, F.col(c.column).isNull())
        elif isinstance(c, MaxLength):
            cur = cur.withColumn(flag, F.coalesce(F.length(c.column) > c.length, F.lit(False)))
        elif isinstance(c, WholeNumber | NumberRange | CalendarDate):
            cur = cur.withColumn(flag, _is_bad_text(c))
        elif isinstance(c, ForeignKey):
            ref = (c.ref.select(F.col(c.ref_column).alias(f"__ref{i}"))
                   .filter(F.col(f"__ref{i}").isNotNull()).distinct()
                   .withColumn(f"__found{i}", F.lit(True)))
            cur = (left_join_spreading_nulls(cur, ref, c.column, f"__ref{i}")
                   .withColumn(flag, F.col(c.column).isNotNull() & F.col(f"__found{i}").isNull())
                   .drop(f"__found{i}"))
        elif isinstance(c, Unique):
            keys = list(c.columns)
            counts = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"__n{i}"))
            if c.existing is not None:
                taken = c.existing.select(*keys).distinct().withColumn(f"__t{i}", F.lit(True))
                counts = counts.join(taken, keys, "left")
            else:
                counts = counts.withColumn(f"__t{i}", F.lit(None).cast("boolean"))
            cur = (cur.join(counts, keys, "left")
                   .withColumn(flag, (F.lit(c.among_rows) & (F.col(f"__n{i}") > 1)) | F.coalesce(F.col(f"__t{i}"), F.lit(False)))
                   .drop(f"__n{i}", f"__t{i}"))
        else:
            raise TypeError(f"unknown constraint {c!r}")
        field = ",".join(c.columns) if isinstance(c, Unique) else c.column
        checks.append(F.when(F.col(flag), F.struct(F.lit(c.reason).alias("reason"),
                                                   F.lit(field).alias("field"))))
    flags = [f"__bad{i}" for i in range(len(constraints))]
    return cur.withColumn(out, F.filter(F.array(*checks), lambda x: x.isNotNull())).drop(*flags)


def first_violation(violations: str = "violations") -> Column:
    return F.get(F.col(violations), 0).getField("reason")


def group_reasons(validated: DataFrame, sample_key: str, violations: str = "violations",
                  samples: int = 5, ok_reason: str = "ok") -> DataFrame:
    """Per reason: the field, the row count and the ``samples`` smallest keys.

    A row with several violations counts once per violation; rows with none
    form the ``ok`` group.  Counts come from a partial aggregate.  Samples
    come from ``row_number() <= samples``, which is planned with a partial
    window-group limit, so at most ``samples`` rows per reason leave each map
    task however large the group.
    """
    exploded = validated.select(
        F.col(sample_key).alias("__key"),
        F.explode(F.when(F.size(violations) > 0, F.col(violations)).otherwise(
            F.array(F.struct(F.lit(ok_reason).alias("reason"),
                             F.lit(None).cast("string").alias("field"))))).alias("__v"))
    flat = exploded.select("__key", F.col("__v.reason").alias("reason"),
                           F.col("__v.field").alias("field"))
    counts = flat.groupBy("reason", "field").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("reason").orderBy(F.col("__key").asc_nulls_last())
    top = (flat.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= samples)
           .groupBy("reason")
           .agg(F.sort_array(F.collect_list("__key")).alias("samples")))
    return (counts.join(top, "reason", "left")
            .select("reason", "field", "rows", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))
            .orderBy(F.col("rows").desc(), F.col("reason")))


# Masking steps, applied in order: "(a)=(b)" pairs, single-quoted text,
# double-quoted text, digit runs.
TEMPLATE_MASKS = (
    (r"\([^)]*\)=\([^)]*\)", "(…)=(…)"),
    (r"'[^']*'", "'…'"),
    (r'"[^"]*"', '"…"'),
    (r"[0-9]+", "N"),
)
TEMPLATE_LENGTH = 200


def error_template(message) -> Column:
    """A refusal message reduced to its template (first 200 characters)."""
    out = F.col(message) if isinstance(message, str) else message
    for pattern, replacement in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.substring(out, 1, TEMPLATE_LENGTH)


# Where a refusal message names columns: "Key (a, b)=(…)", and "column" with a
# name in double quotes, single quotes, backticks or none.
BLAMED_KEY = r"\bKey \((.+?)\)=\("
BLAMED_COLUMN = r"""(?i)\bcolumn\s+["'`]?((?<=")[^"]+|(?<=')[^']+|(?<=`)[^`]+|[A-Za-z_][A-Za-z0-9_]*)"""


def blamed_column(message) -> Column:
    """The column a PostgreSQL or MySQL message blames, without quotes; the
    columns of a key stay one text; NULL if none is named."""
    m = F.col(message) if isinstance(message, str) else message
    return F.coalesce(*[F.nullif(F.regexp_extract(m, pattern, 1), F.lit(""))
                        for pattern in (BLAMED_KEY, BLAMED_COLUMN)])


def blamed_columns(errors: DataFrame, message: str) -> DataFrame:
    """Refusals per blamed column, messages that name none included."""
    return errors.groupBy(blamed_column(message).alias("column")).agg(F.count("*").alias("refusals"))


def error_templates(errors: DataFrame, message: str) -> DataFrame:
    """One row per template with the number of messages having it."""
    return errors.groupBy(error_template(message).alias("template")).agg(
        F.count(F.lit(1)).alias("rows"))
