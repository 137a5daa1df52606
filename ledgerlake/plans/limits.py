"""Declared limits of the rows that a table job gives.

A cell may hold more characters than its ``varchar(n)`` column takes, or a number
with more integer digits than its ``numeric(p,s)`` column. Numbers are judged when
the headers are mapped, since a lenient cast turns an overflow into null; texts
are judged last, as the job leaves them. In between the findings travel with their
row, so those of a row that the job drops go with it.

Jobs look for broken limits only if their inputs are :class:`LimitedInputs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cast import numeric_shape, strip
from ledgerlake.plans.feeds import Field, SheetSpec
from ledgerlake.sources.archive import Inputs

#: The sheet of a row, and the fields whose limits it breaks in declared order.
LIMITS = "_limits"
LIMITS_TYPE = "struct<sheet:string,broken:array<struct<field_no:int,column:string>>>"


class LimitedInputs(Inputs):
    """The same inputs, with room in every sheet row for broken limits."""

    def __init__(self, inputs: Inputs):
        super().__init__(inputs.spark, inputs.data_dir)
        self._inputs = inputs

    def table(self, name: str) -> DataFrame:
        return getattr(self._inputs, name)

    def rows_of(self, file_id: str) -> DataFrame:
        return self._inputs.rows_of(file_id).withColumn(LIMITS, F.lit(None).cast(LIMITS_TYPE))

    def row_count(self, file_id: str) -> int:
        return self._inputs.row_count(file_id)


def carried(df: DataFrame) -> tuple[str, ...]:
    """The columns that a job hands on beside its own."""
    return (LIMITS,) if LIMITS in df.columns else ()


def _too_wide(field: Field) -> Column | None:
    declared = field.declared.lower()
    if not declared.startswith("numeric") or "(" not in declared:
        return None
    precision, scale = numeric_shape(declared)
    text = strip(field.column)
    # Leading zeros do not count.
    digits = F.length(F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1))
    return text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$") & (digits > precision - scale)


def _too_long(field: Field) -> Column | None:
    declared = field.declared.lower()
    if not declared.startswith("varchar"):
        return None
    return F.length(field.column) > int(declared[declared.index("(") + 1:declared.index(")")])


def _broken(spec: SheetSpec, test) -> Column:
    found = [(i, f, test(f)) for i, f in enumerate(spec.fields)]
    hits = [F.when(broken, F.struct(F.lit(i).alias("field_no"), F.lit(f.column).alias("column")))
            for i, f, broken in found if broken is not None]
    return F.array_compact(F.array(*hits)).cast("array<struct<field_no:int,column:string>>")


def judge_numbers(df: DataFrame, spec: SheetSpec) -> DataFrame:
    """Note the numbers that are too wide; mapped columns are still text."""
    if not carried(df):
        return df
    return df.withColumn(LIMITS, F.struct(F.col("sheet_name").alias("sheet"), _broken(spec, _too_wide).alias("broken")))


def judge_texts(df: DataFrame, spec: SheetSpec, columns: tuple[str, ...]) -> DataFrame:
    """Note the texts that are too long too, and forget about fields that are not
    among the job's ``columns``."""
    if not carried(df):
        return df
    both = F.array_sort(F.concat(F.col(LIMITS)["broken"], _broken(spec, _too_long)))
    written = F.filter(both, lambda f: f["column"].isin(*columns))
    return df.withColumn(LIMITS, F.struct(F.col(LIMITS)["sheet"].alias("sheet"), written.alias("broken")))
