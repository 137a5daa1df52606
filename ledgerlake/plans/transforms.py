"""Named user hooks that run between field mapping and casting.

A hook is a function ``(mapped, context) -> DataFrame``. ``mapped`` holds the
rows of a feed's sheet after header mapping (mapped columns as text, null
tokens applied, the raw ``cells`` kept so a hook can borrow unmapped
columns); ``context`` gives the whole workbook (every sheet of the same
batches) and the loaded tables. The hook's result is then cast by the feed's
declared types and cleared of all-null rows, like any table job.

Hooks are plain DataFrame functions, so they run inside the same distributed
plan as the rest of the job; a hook must not collect rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_name
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import feed_rows, finish, mapped_frame
from ledgerlake.sources.archive import Inputs


class UnknownTransform(KeyError):
    """No hook is registered under the requested name."""


@dataclass(frozen=True)
class HookContext:
    """What a hook may read besides its own rows."""
    inputs: Inputs        # the loaded tables
    workbook: DataFrame   # every sheet row of the same batches
    file_id: str


Hook = Callable[[DataFrame, HookContext], DataFrame]
_HOOKS: dict[str, Hook] = {}


def register_transform(name: str) -> Callable[[Hook], Hook]:
    """Decorator registering ``fn`` as the hook ``name`` (a later
    registration under the same name replaces the earlier one)."""
    def add(fn: Hook) -> Hook:
        _HOOKS[name] = fn
        return fn
    return add


def available_transforms() -> list[str]:
    return sorted(_HOOKS)


def get_transform(name: str) -> Hook:
    """The hook registered as ``name``; an unknown name is an error that
    lists the known ones."""
    if name not in _HOOKS:
        raise UnknownTransform(f"no transform named {name!r}; known: {available_transforms()}")
    return _HOOKS[name]


def read_feed_with_hook(inputs: Inputs, file_id: str, hook: str, columns: Sequence[str],
                        spec_index: int = 0) -> DataFrame:
    """Standard reading of one sheet spec of ``file_id``, the named hook,
    then the feed's lenient casts and the all-null row filter; output
    ``columns`` plus lineage."""
    fn = get_transform(hook)
    spec = sheet_spec(file_id, spec_index)
    workbook = feed_rows(inputs, file_id)
    mapped = mapped_frame(feed_rows(inputs, file_id, spec), spec, keep_cells=True)
    out = fn(mapped, HookContext(inputs=inputs, workbook=workbook, file_id=file_id))
    return finish(out, spec, columns)


@register_transform("bank_code_by_name")
def bank_code_by_name(mapped: DataFrame, ctx: HookContext) -> DataFrame:
    """Bank code of each bank account, found by normalised bank name in the
    unit's bank list that was current when the account list was made (a
    hook that reads a loaded table)."""
    from ledgerlake.plans.dimensions import bank_dimension_keys, bank_lookup_batches
    df = mapped.join(bank_lookup_batches(ctx.inputs), "batch_id", "left")
    df = df.withColumn("_name_key", normalize_name(F.col("Bank_Name")))
    dim = bank_dimension_keys(ctx.inputs).select(
        F.col("batch_id").alias("lookup_batch"), F.col("name_key").alias("_name_key"),
        F.col("Bank_Code"))
    return df.join(dim, ["lookup_batch", "_name_key"], "left")


@register_transform("sheet_title")
def sheet_title(mapped: DataFrame, ctx: HookContext) -> DataFrame:
    """Adds ``Sheet_Title``: the first non-empty cell of the sheet's first
    row, read from the workbook (a hook that reads the raw sheet)."""
    first = ctx.workbook.filter(F.col("row_no") == 1).select(
        "batch_id", "sheet_index",
        F.get(F.filter("cells", lambda c: F.length(F.trim(c)) > 0), 0).alias("Sheet_Title"))
    return mapped.join(first, ["batch_id", "sheet_index"], "left")
