WITH reports AS (
    SELECT
        user_id, event_type, ts::DATE AS day,
        first(value ORDER BY event_id DESC, value DESC) AS reported
    FROM events
    WHERE user_id NOTNULL AND event_type NOTNULL AND ts NOTNULL AND isfinite(value)
    GROUP BY ALL
), starts AS (
    SELECT *, lag(reported) OVER (PARTITION BY user_id, event_type ORDER BY day) AS before
    FROM reports
    QUALIFY (abs(reported - before) > 0.1 * greatest(abs(reported), abs(before))) IS NOT FALSE
)
SELECT
    s.user_id, s.event_type,
    (row_number() OVER series)::INTEGER AS version_number,
    s.reported AS value,
    count(*) AS times_reported,
    s.day + 1 AS valid_from,
    lead(s.day + 1) OVER series AS valid_to
FROM reports r
ASOF JOIN starts s ON r.user_id = s.user_id AND r.event_type = s.event_type AND r.day >= s.day
GROUP BY s.user_id, s.event_type, s.day, s.reported
WINDOW series AS (PARTITION BY s.user_id, s.event_type ORDER BY s.day)
