-- Each user's latest event of each type.
SELECT * FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type ORDER BY ts DESC, event_id DESC, value DESC, props DESC
) = 1
