"""Independent DuckDB SQL reference implementations of the activity queries, using their default arguments."""

_ACTIVE_CTE = """
    active AS (
        SELECT user_id::VARCHAR AS user_id, event_time::DATE AS day,
               bool_and(loaded_on > event_time::DATE) AS only_late
        FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
    calendar AS (SELECT DATE '2022-12-01' + n::INT AS date FROM range(90) offsets(n))"""


def _activity_bits_sql(snapshot_date: str, leftmost: str) -> str:
    return f"""
    WITH {_ACTIVE_CTE},
    aged AS (
        SELECT user_id, CASE WHEN day BETWEEN '2023-01-01' AND '{leftmost}' THEN DATE '{leftmost}' - day END AS age
        FROM active WHERE day <= '{snapshot_date}')
    SELECT user_id, DATE '{snapshot_date}' AS date,
           coalesce(bit_or(2147483648 >> age), 0) AS activity_bits,
           lpad(bin(activity_bits), 32, '0') AS bit_string,
           count(age) > 0 AS dim_is_monthly_active,
           coalesce(min(age) < 7, false) AS dim_is_weekly_active,
           coalesce(min(age) = 0, false) AS dim_is_daily_active
    FROM aged GROUP BY user_id"""


ACTIVITY_BITS = _activity_bits_sql("2023-01-31", leftmost="2023-01-31")

COMPLETED_DAY_BITS = _activity_bits_sql("2023-01-30", leftmost="2023-01-29")

ALL_SNAPSHOTS = f"""
    WITH {_ACTIVE_CTE}
    SELECT user_id, list(day ORDER BY day DESC) AS dates_active, date
    FROM active JOIN calendar ON day <= date GROUP BY user_id, date"""

MONTH_END_SNAPSHOT = f"SELECT * FROM ({ALL_SNAPSHOTS}) WHERE date = '2023-01-31'"

REPAIRED_SNAPSHOT_ROWS = f"""
    WITH {_ACTIVE_CTE}
    SELECT user_id, list(day ORDER BY day DESC) AS dates_active, date,
           count(*) FILTER (only_late)::INT AS added_dates, bool_and(only_late) AS is_new
    FROM active JOIN calendar ON day <= date GROUP BY user_id, date HAVING bool_or(only_late)"""

DEVICE_SNAPSHOT = """
    SELECT user_id::VARCHAR AS user_id, device_type, list(day ORDER BY day DESC) AS dates_active,
           DATE '2023-01-31' AS date, sum(if(day >= '2023-01-01', 2 ** day(day), 0))::BIGINT AS activity_bits
    FROM (SELECT DISTINCT user_id, device_type, event_time::DATE AS day FROM web_events)
    WHERE user_id IS NOT NULL AND day <= '2023-01-31' GROUP BY user_id, device_type"""

ACTIVE_DAYS_HISTOGRAM = f"""
    WITH {_ACTIVE_CTE},
    per_user AS (
        SELECT count(*) FILTER (day >= '2023-01-01')::INT AS month_days,
               count(*) FILTER (day >= '2023-01-25')::INT AS week_days
        FROM active WHERE day <= '2023-01-31' GROUP BY user_id)
    SELECT month_days, week_days, count(*) AS users FROM per_user GROUP BY ALL"""

STREAKS = f"""
    WITH {_ACTIVE_CTE},
    counted AS (SELECT user_id, day FROM active WHERE day <= '2023-02-28'),
    starts AS (FROM counted EXCEPT SELECT user_id, day + 1 FROM counted),
    ends AS (FROM counted EXCEPT SELECT user_id, day - 1 FROM counted),
    stretches AS (
        SELECT s.user_id, s.day AS first_day, min(e.day) AS last_day, (min(e.day) - s.day + 1)::INT AS days
        FROM starts s JOIN ends e ON e.user_id = s.user_id AND e.day >= s.day GROUP BY s.user_id, s.day)
    SELECT user_id, sum(days)::INT AS days_active, count(*)::INT AS streaks, max(days) AS longest_streak,
           first(first_day ORDER BY days DESC, first_day) AS longest_start,
           coalesce(max(days) FILTER (last_day = '2023-02-28'), 0) AS current_streak
    FROM stretches GROUP BY user_id"""

ACTIVE_USERS = f"""
    WITH {_ACTIVE_CTE}
    SELECT date,
           count(DISTINCT user_id) FILTER (day = date) AS daily_active,
           count(DISTINCT user_id) FILTER (day > date - 7) AS weekly_active,
           count(DISTINCT user_id) FILTER (day > date - 31) AS monthly_active,
           count(DISTINCT user_id) AS known_users
    FROM calendar LEFT JOIN active ON day <= date GROUP BY date"""

GROWTH_ACCOUNTING = f"""
    WITH {_ACTIVE_CTE},
    seen AS (
        SELECT date, min(day) = date AS is_first, bool_or(day = date) AS on_day, bool_or(day = date - 1) AS day_before
        FROM calendar LEFT JOIN active ON day <= date GROUP BY date, user_id)
    SELECT date,
           count(*) FILTER (is_first) AS new_users,
           count(*) FILTER (on_day AND day_before) AS retained,
           count(*) FILTER (on_day AND NOT day_before AND NOT is_first) AS resurrected,
           count(*) FILTER (day_before AND NOT on_day) AS churned,
           count(*) FILTER (NOT day_before AND NOT on_day) AS stale
    FROM seen GROUP BY date"""

RETENTION = f"""
    WITH {_ACTIVE_CTE},
    cohorts AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id HAVING min(day) >= '2022-12-01')
    SELECT cohort_date, (date - cohort_date)::INT AS days_since, count(*) AS cohort_size,
           count(a.day) AS active_users, count(a.day) / count(*) AS retention
    FROM cohorts c
    JOIN calendar ON date >= cohort_date
    LEFT JOIN active a ON a.user_id = c.user_id AND a.day = date
    GROUP BY cohort_date, date"""
