"""Jobs over many feeds read the archive once, and send no table around whole."""

from __future__ import annotations

import datetime as dt

import pytest
from grids import GRID_SCHEMA, REGISTRY_SCHEMA, inputs, registry_row, sheet

from ledgerlake.plans import combined, histories, rebuild, validation
from ledgerlake.plans.feeds import sheet_spec
from ledgerlake.plans.reading import read_feed
from ledgerlake.sources.archive import FrameInputs

DAY = dt.datetime(2026, 1, 5)
FEED = "fact_cashflow"


class WholeArchive(FrameInputs):
    """An archive that no single feed may be read from."""

    def rows_of(self, file_id: str):
        raise AssertionError(f"the job of {file_id} reads the whole archive")


def _ledger() -> list[tuple]:
    """One line, made up for the test."""
    spec = sheet_spec(FEED)
    line = {"Posting_Date": "2026-01-02", "Voucher_No": "PC1"}
    return sheet("a", [[f.source for f in spec.fields], [line.get(f.column) for f in spec.fields]], start=spec.header_row)


@pytest.mark.parametrize("job", [
    lambda i, root: validation.dry_run_profile(i, [FEED]),
    lambda i, root: validation.check_constraints(i, [FEED]),
    lambda i, root: histories.lost_vouchers(i, root),
    lambda i, root: combined.loaded_tables(i)(FEED),
], ids=["dry_run_profile", "check_constraints", "lost_vouchers", "loaded_tables"])
def test_jobs_of_many_feeds_read_the_archive_once(spark, tmp_path, job):
    whole = WholeArchive(spark, sheet_rows=spark.createDataFrame(_ledger(), GRID_SCHEMA),
                         batches=spark.createDataFrame([registry_row(FEED, "a", DAY)], REGISTRY_SCHEMA))
    job(whole, str(tmp_path)).collect()


def test_loaded_rows_are_stored_as_parquet(spark):
    given = inputs(spark, _ledger(), [registry_row(FEED, "a", DAY)])
    rows = rebuild.loaded_rows(given, FEED, rebuild.load_order(given))
    assert rows.count() == 1
    assert any(f.endswith(".parquet") for f in rows.inputFiles())


def test_headers_are_not_sent_to_every_task(spark):
    rows = read_feed(inputs(spark, _ledger(), [registry_row(FEED, "a", DAY)]), FEED)
    assert rows.count() == 1
    assert "ShuffledHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
