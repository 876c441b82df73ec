SELECT event_id, e.user_id, e.event_type, v.version_number AS known_version, v.value AS known_value
FROM events e
LEFT JOIN @event_value_versions v
    ON v.user_id = e.user_id AND v.event_type = e.event_type
    AND ts::DATE >= valid_from AND ts::DATE < coalesce(valid_to, 'infinity')
