"""DuckDB SQL reference implementations of the exact site metric queries, using their default arguments."""

_HITS_CTE = """
    hits AS (
        SELECT *, event_time::DATE AS date, date_trunc('month', event_time)::DATE AS month_start
        FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""


def _array_elements_cte(through: str = "9999-12-31") -> str:
    """Build CTEs with one row per array element: a user's daily counts for each month in which they have a hit."""
    return f"""{_HITS_CTE},
    positions AS (
        SELECT user_id, month_start,
               month_start + unnest(range(day(least(last_day(month_start), DATE '{through}'))))::INT AS date
        FROM hits WHERE hits.date <= '{through}' GROUP BY user_id, month_start),
    cells AS (
        SELECT user_id, month_start, date, count(event_time) AS site_hits, count(referrer) AS referred_hits,
               count(*) FILTER (loaded_on > date) AS late
        FROM positions LEFT JOIN hits USING (user_id, month_start, date) GROUP BY ALL)"""


def _arrays_sql(metric: str, through: str = "9999-12-31") -> str:
    return f"""
    WITH {_array_elements_cte(through)}
    SELECT user_id, month_start, '{metric}' AS metric_name, list({metric} ORDER BY date) AS metric_array
    FROM cells GROUP BY user_id, month_start"""


SITE_HIT_ARRAYS = _arrays_sql("site_hits")

ALL_ARRAYS = f"({SITE_HIT_ARRAYS}) UNION ALL ({_arrays_sql('referred_hits')})"

ARRAYS_THROUGH_JANUARY_2 = _arrays_sql("site_hits", "2023-01-02")

ARRAY_LENGTHS = f"""
    SELECT len(metric_array)::INT AS array_length, count(*) AS row_count
    FROM ({_arrays_sql("site_hits", "2023-01-03")}) GROUP BY ALL"""

DAILY_TOTALS = f"""
    WITH {_array_elements_cte("2023-01-03")}
    SELECT 'site_hits' AS metric_name, date AS adjusted_date, sum(site_hits)::BIGINT AS value
    FROM cells GROUP BY date"""

REPAIRED_ARRAYS = f"""
    WITH {_array_elements_cte()}
    SELECT user_id, month_start, 'site_hits' AS metric_name, list(site_hits ORDER BY date) AS metric_array,
           sum(late)::BIGINT AS late_hits, sum(late) = sum(site_hits) AS is_new
    FROM cells GROUP BY user_id, month_start"""

MONTH_SUMS = f"""
    WITH {_array_elements_cte()},
    days AS (
        SELECT metric_name, month_start, date, sum(value)::BIGINT AS total, count(*) AS users
        FROM cells UNPIVOT (value FOR metric_name IN (site_hits, referred_hits)) GROUP BY ALL)
    SELECT metric_name, month_start, list(total ORDER BY date) AS summed_array, max(users) AS users
    FROM days GROUP BY metric_name, month_start"""

USER_DAYS = f"""
    WITH {_array_elements_cte()}
    SELECT user_id, 'site_hits' AS metric_name, date AS adjusted_date, site_hits AS value,
           sum(site_hits) OVER (PARTITION BY user_id, month_start ORDER BY date)::BIGINT AS month_to_date
    FROM cells"""

HOST_ARRAYS = """
    WITH dated AS (
        SELECT host, user_id, event_time, event_time::DATE AS date, date_trunc('month', event_time)::DATE AS month_start
        FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL),
    positions AS (
        SELECT host, month_start, count(DISTINCT user_id) AS month_users,
               month_start + unnest(range(day(last_day(month_start))))::INT AS date
        FROM dated GROUP BY host, month_start),
    cells AS (
        SELECT host, month_start, month_users, date, count(event_time) AS hits, count(DISTINCT user_id) AS users
        FROM positions LEFT JOIN dated USING (host, month_start, date) GROUP BY ALL)
    SELECT host, month_start, list(hits ORDER BY date) AS hit_array, list(users ORDER BY date) AS user_array,
           month_users
    FROM cells GROUP BY host, month_start, month_users"""

DAILY_HITS_AFTER_RERUN = f"""
    WITH {_HITS_CTE}
    SELECT date, user_id, count(*) AS hits
    FROM hits WHERE month_start <> '2023-01-01' OR device_type <> 'bot' GROUP BY date, user_id"""

PROPERTY_ENTRIES = """
    SELECT user_id, event_time,
           [entry FOR entry IN [{key: 'device_type', value: device_type}, {key: 'host', value: host},
                                {key: 'referrer', value: referrer}, {key: 'url', value: url}]
            IF entry.value IS NOT NULL] AS properties
    FROM web_events"""

ADDITIVITY = f"""
    WITH {_HITS_CTE},
    parts AS (
        SELECT month_start, 'host' AS dimension, count(*) AS hits, count(DISTINCT user_id) AS users
        FROM hits GROUP BY month_start, host
        UNION ALL
        SELECT month_start, 'device_type', count(*), count(DISTINCT user_id) FROM hits GROUP BY month_start, device_type
        UNION ALL
        SELECT month_start, 'date', count(*), count(DISTINCT user_id) FROM hits GROUP BY month_start, date),
    wholes AS (SELECT month_start, count(*) AS hits, count(DISTINCT user_id) AS users FROM hits GROUP BY month_start)
    SELECT month_start, dimension, measure, sum(subtotal)::BIGINT AS subtotal_sum, grand_total,
           sum(subtotal) = grand_total AS is_additive
    FROM (FROM parts UNPIVOT (subtotal FOR measure IN (hits, users)))
    JOIN (FROM wholes UNPIVOT (grand_total FOR measure IN (hits, users))) USING (month_start, measure)
    GROUP BY month_start, dimension, measure, grand_total"""
