"""The dashboard's history by month, and a calendar extended to all years with a release."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from cinestar.plans import loads
from cinestar.plans.calendar_years import extend_dates, missing_days
from cinestar.plans.revenue_history import revenue_changes
from cinestar.plans.views import LANGUAGES_OF_COUNTRIES
from cinestar.schemas import LANDED_TABLES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from cinestar.session import new_work_dir
from cinestar.sources.landed import load_sources


def test_language_question_never_multiplies_the_rows_of_people(spark):
    for table in WAREHOUSE_TABLES:
        folder = new_work_dir(spark, table)
        spark.createDataFrame([], WAREHOUSE_SCHEMAS[table]).write.parquet(folder)
        spark.read.parquet(folder).createOrReplaceTempView(table)
    plan = spark.sql(LANGUAGES_OF_COUNTRIES)._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not any("person" in line for line in repeated)


def test_no_change_times(spark, data_dir):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    assert revenue_changes(source.with_tables(**{t: source[t].limit(0) for t in LANDED_TABLES})).count() == 0


def test_missing_days_complete_rows_without_a_date(spark):
    # Made up: one key without its date, one that stands for another day.
    releases = spark.sql("select date'2024-05-05' release_date union all select null")
    stored = spark.sql(
        "select 20240101 date_pk, date'2024-01-01' date_date, 2024 date_year, 1 date_quarter, 1 date_month_num, 'January' date_month_name"
        " union all select 20240102, null, null, 9, null, null union all select 20240103, date'1999-01-03', 1999, 1, 1, 'January'"
        " union all select null, null, null, null, null, null"
    )
    rows = {r["date_pk"]: tuple(r)[1:] for r in missing_days(releases, stored).collect()}
    assert len(rows) == 364 and not {20240101, 20240103} & set(rows)
    assert [str(v) for v in rows[20240102]] == ["2024-01-02", "2024", "9", "1", "January"]
    assert [str(v) for v in rows[20241231]] == ["2024-12-31", "2024", "4", "12", "December"]


def test_extended_calendar_gains_the_facts_lost_for_a_date(spark, data_dir):
    source = load_sources(spark, f"{data_dir}/sf0.001")
    calendar = source["calendar_sheet"].where("coalesce(year_cell, '') not like '200%'")
    warehouse = loads.Warehouse(spark, new_work_dir(spark, "warehouse"), source.with_tables(calendar_sheet=calendar))
    loads.load_whole_tables(warehouse.src, warehouse.root)
    rows = lambda table: Counter(tuple(r) for r in warehouse.read(table).collect())
    facts, unresolved, days = rows("moviesfact"), rows("unresolved_facts"), rows("datedim")
    gained = extend_dates(warehouse).collect()
    assert gained and sum(r["facts"] for r in gained) > 0
    assert facts <= rows("moviesfact") and days <= rows("datedim")
    assert rows("moviesfact").total() - facts.total() == sum(r["facts"] for r in gained)
    assert rows("datedim").total() - days.total() == sum(r["days"] for r in gained)
    lost = Counter({r: n for r, n in unresolved.items() if r[4] != "date" or r[3] is None})
    assert rows("unresolved_facts") == lost
    assert loads.key_violations({t: warehouse.read(t) for t in WAREHOUSE_TABLES}).count() == 0
    assert extend_dates(warehouse).count() == 0
    with pytest.raises(ValueError, match="extended"):
        loads.load_whole_tables(warehouse.src, warehouse.root)
