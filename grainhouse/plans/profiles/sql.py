"""DuckDB SQL reference implementations of the profile queries, using their default arguments."""

_RECORDS_CTE = """
    records AS (
        SELECT *, changed_at::DATE AS day,
               row_number() OVER (PARTITION BY user_id ORDER BY changed_at, record_id) AS turn
        FROM user_profiles WHERE user_id IS NOT NULL AND changed_at IS NOT NULL)"""


def _history_sql(through: str = "NULL", loaded_by: str = "9999-12-31") -> str:
    return f"""
    WITH {_RECORDS_CTE},
    days AS (
        SELECT DISTINCT ON (user_id, day) * FROM records
        WHERE loaded_on <= '{loaded_by}' AND (day > {through}::DATE) IS NOT TRUE ORDER BY user_id, day, turn DESC)
    SELECT d.user_id, d.weight_kg, d.notification_channel, d.day AS start_date,
           coalesce(lead(d.day) OVER (PARTITION BY d.user_id ORDER BY d.day) - 1, {through}::DATE) AS end_date
    FROM days d ASOF LEFT JOIN days p ON p.user_id = d.user_id AND d.day > p.day
    WHERE p.day IS NULL
       OR d.weight_kg IS DISTINCT FROM p.weight_kg
       OR d.notification_channel IS DISTINCT FROM p.notification_channel"""


OPEN_HISTORY = _history_sql()

HISTORY_THROUGH_FEBRUARY = _history_sql("'2023-02-28'")

MERGED_HISTORY = f"""
    SELECT merged.*,
           CASE WHEN stored.user_id IS NULL THEN 'inserted'
                WHEN stored IS NOT DISTINCT FROM merged THEN 'kept' ELSE 'updated' END AS change
    FROM ({HISTORY_THROUGH_FEBRUARY}) merged
    LEFT JOIN ({_history_sql("'2023-01-31'", loaded_by="2023-01-31")}) stored
      ON stored.user_id = merged.user_id AND stored.start_date = merged.start_date"""

FIRST_BIRTH_DATES = f"""
    WITH {_RECORDS_CTE}
    SELECT user_id, first(birth_date ORDER BY turn) FILTER (birth_date IS NOT NULL) AS birth_date,
           count(DISTINCT birth_date) AS distinct_values, count(DISTINCT birth_date) > 1 AS has_changed
    FROM records GROUP BY user_id"""

MERGED_CURRENT_PROFILES = f"""
    WITH {_RECORDS_CTE}
    SELECT user_id, record_id, changed_at, weight_kg, notification_channel,
           CASE WHEN min(loaded_on) OVER of_user > '2023-01-31' THEN 'inserted'
                WHEN loaded_on <= '2023-01-31' THEN 'kept' ELSE 'updated' END AS change
    FROM records WINDOW of_user AS (PARTITION BY user_id) QUALIFY turn = max(turn) OVER of_user"""

ORIGINAL_AND_CURRENT = f"""
    WITH {_RECORDS_CTE}
    SELECT user_id,
           first(notification_channel ORDER BY turn) AS original_channel,
           last(notification_channel ORDER BY turn) AS current_channel,
           first(weight_kg ORDER BY turn) AS original_weight_kg,
           last(weight_kg ORDER BY turn) AS current_weight_kg,
           original_channel IS DISTINCT FROM current_channel
               OR original_weight_kg IS DISTINCT FROM current_weight_kg AS differs
    FROM records GROUP BY user_id"""

CHANNEL_USERS = f"""
    WITH {_RECORDS_CTE},
    states AS (
        SELECT date, last(notification_channel ORDER BY turn) AS notification_channel
        FROM records JOIN (SELECT DATE '2022-12-01' + n::INT AS date FROM range(90) offsets(n)) ON day <= date
        GROUP BY date, user_id)
    SELECT date, notification_channel, count(*) AS users FROM states GROUP BY ALL"""

HITS_WITH_VERSION = f"""
    SELECT e.user_id, event_time, host, weight_kg, notification_channel, start_date
    FROM web_events e
    LEFT JOIN ({OPEN_HISTORY}) h
      ON h.user_id = e.user_id AND event_time::DATE BETWEEN start_date AND coalesce(end_date, 'infinity')"""
