"""Test that orders use their event's timestamp and that their properties are scanned only once."""

import pytest

from hitloom.catalog import get_builtin_queries, load_sql
from hitloom.sources.schemas import EVENT_DATA, EVENTS, SOURCES
from tests.support import assert_same_rows, at, open_tables, read_table, write_table


@pytest.mark.parametrize(
    "name", ["revenue_series", "revenue_comparison", "period_comparison"]
)
def test_out_of_range_property_timestamps_do_not_drop_orders(
    spark, sample, tmp_path, name
):
    backdated_rows = [
        row | {"created_at": at("2020-01-01")} for row in read_table(sample, EVENT_DATA)
    ]
    write_table(tmp_path, EVENT_DATA, backdated_rows)
    for table in (EVENTS, SOURCES):
        (tmp_path / table.plain_name).symlink_to(f"{sample}/{table.plain_name}")
    report_df = get_builtin_queries()[name](spark, str(tmp_path))
    assert_same_rows(
        report_df, open_tables(sample).sql(load_sql(name)).to_arrow_table()
    )
    assert not any(EVENT_DATA.plain_name in file for file in report_df.inputFiles())
