"""The stored monthly figures against one computation over all rows taken in, and after interrupted runs."""

import datetime as dt
import os

import pytest

from accountpulse.config import ReportConfig
from accountpulse.plans.refresh import account_activity_refresh, run_days
from accountpulse.sources.tables import load_tables

from ._compare import duckdb_over, rows_of, sql_rows

# The latest row of each event up to 2026-12-15, all app users until then, and for each month the
# last run that met a row of it or a newer row of an event that was dated there before.
FIGURES = """
WITH runs AS (SELECT unnest([DATE '2026-07-01', DATE '2026-08-01', DATE '2026-09-01', DATE '2026-10-01', DATE '2026-11-01',
                             DATE '2026-12-01', DATE '2026-12-15']) AS run),
ses AS (SELECT *, strftime(timezone('America/Sao_Paulo', day), '%Y-%m') AS month,
               (SELECT min(run) FROM runs WHERE timezone('America/Sao_Paulo', _synced_at) < run) AS run FROM sessions),
app AS (SELECT *, strftime(timezone('America/Sao_Paulo', base_date), '%Y-%m') AS month,
               (SELECT min(run) FROM runs WHERE timezone('America/Sao_Paulo', _synced_at) < run) AS run FROM app_actions),
states AS (SELECT event_id, run, arg_max(month, _synced_at) AS month FROM ses WHERE run IS NOT NULL GROUP BY ALL),
left_by AS (SELECT lag(month) OVER (PARTITION BY event_id ORDER BY run) AS month, run FROM states),
written AS (SELECT month, max(run) AS written FROM (SELECT month, run FROM ses UNION ALL SELECT month, run FROM app UNION ALL FROM left_by)
            GROUP BY month),
latest AS (SELECT * FROM ses WHERE run IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _synced_at DESC, day DESC, status DESC) = 1),
facts AS (SELECT month, contract_id, TRY_CAST(company_id AS BIGINT) AS own, 1 AS session, NULL AS user_id,
                 CASE WHEN session_type IN ('Corporate Sponsored', 'Corporate Employee', 'Partnership') THEN price
                      WHEN session_type IN ('Corporate Regular', 'Distribution') THEN charge_value
                      WHEN session_type = 'Corporate Coparticipation' THEN b2b_paid_value END AS revenue
          FROM latest WHERE status = 'paid' AND b2_type = 'B2B'
          UNION ALL SELECT month, contract_id, NULL, NULL, user_id, NULL FROM app WHERE run IS NOT NULL AND user_id IS NOT NULL)
SELECT f.month, c.id AS company_id, c.name AS company_name, count(session) AS paid_sessions,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS active_users, any_value(written) AS written
FROM facts f LEFT JOIN contracts k ON k.id = f.contract_id JOIN company c ON c.id = coalesce(k.company_id, f.own) JOIN written USING (month)
WHERE c.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo') GROUP BY ALL
"""


def test_runs_fall_on_month_starts_and_the_last_day():
    assert run_days(dt.date(2026, 7, 1), dt.date(2026, 9, 1)) == [dt.date(2026, m, 1) for m in (7, 8, 9)]
    assert run_days(dt.date(2026, 7, 5), dt.date(2026, 8, 2)) == [dt.date(2026, 7, 5), dt.date(2026, 8, 1), dt.date(2026, 8, 2)]


def test_figures_equal_one_computation_even_after_a_stop(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    tables = load_tables(spark, folder)

    def stop(number):
        if number == 3:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        account_activity_refresh(tables, scratch, after_run=stop)
    # The fourth run wrote some files but no marker.
    os.makedirs(f"{scratch}/figures/v=4/_part=2026-09")
    untouched = {p: os.stat(f"{scratch}/figures/v=1/{p}").st_mtime_ns for p in os.listdir(f"{scratch}/figures/v=1")}
    found = account_activity_refresh(tables, scratch)
    assert rows_of(found) == sql_rows(duckdb_over(folder), FIGURES, found.columns)
    assert len(found.select("written").distinct().collect()) > 3
    assert untouched == {p: os.stat(f"{scratch}/figures/v=1/{p}").st_mtime_ns for p in os.listdir(f"{scratch}/figures/v=1")}
    again = account_activity_refresh(tables, scratch, ReportConfig())
    assert rows_of(again) == rows_of(found)
