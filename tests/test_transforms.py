"""User hooks: the registry, an unknown name, and a hook that reads loaded
tables giving the same rows as the built-in bank-account job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import dimensions, transforms
from ledgerlake.sources.archive import Inputs


def test_unknown_hook_is_an_error_naming_the_known_ones():
    with pytest.raises(transforms.UnknownTransform) as err:
        transforms.get_transform("no_such_hook")
    assert "bank_code_by_name" in str(err.value)


def test_registered_hook_is_listed_and_replaceable():
    @transforms.register_transform("test_upper_names")
    def first(mapped, ctx):
        return mapped

    @transforms.register_transform("test_upper_names")
    def second(mapped, ctx):
        return mapped.withColumn("Bank_Name", F.upper("Bank_Name"))

    assert "test_upper_names" in transforms.available_transforms()
    assert transforms.get_transform("test_upper_names") is second


def test_lookup_hook_matches_the_bank_account_job(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    cols = ("Account_Bank", "Bank_Name", "Bank_Code", "_batch_id", "_source_file")
    hooked = transforms.read_feed_with_hook(i, "dim_account_number", "bank_code_by_name",
                                            cols[:3]).select(*cols)
    built = dimensions.dim_account_number(i).select(*cols)
    assert hooked.count() > 0
    assert hooked.exceptAll(built).isEmpty() and built.exceptAll(hooked).isEmpty()


def test_raw_sheet_hook_sees_the_workbook(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    out = transforms.read_feed_with_hook(i, "dim_warehouse", "sheet_title",
                                         ("Warehouse_Code", "Warehouse_Name", "Sheet_Title"))
    titled = out.filter(F.col("Sheet_Title").isNotNull()).count()
    assert out.count() > 0 and titled == out.count()
