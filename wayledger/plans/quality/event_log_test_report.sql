-- uses: status_chain_gaps, check_allowed_transitions, check_payload_contract
-- Violations are keyed by "<test> <column_name> <severity>".
SELECT
    'bi_events' AS table_name,
    split_part(entry.key, ' ', 1) AS test,
    split_part(entry.key, ' ', 2) AS column_name,
    split_part(entry.key, ' ', 3) AS severity,
    entry.value AS violations,
    if(violations = 0, 'pass', severity) AS outcome
FROM (
    SELECT unnest(map_entries(MAP {
        'not_null event_id error': count(*) - count(event_id),
        'not_null event_domain error': count(*) - count(event_domain),
        'not_null event_name error': count(*) - count(event_name),
        'not_null entity_type error': count(*) - count(entity_type),
        'not_null entity_id error': count(*) - count(entity_id),
        'not_null occurred_at error': count(*) - count(occurred_at),
        'accepted_values environment error': count(*) FILTER (environment NOT IN ('prod', 'staging', 'synthetic')),
        'not_null environment warn': count(*) - count(environment),
        'accepted_values actor_type warn':
            count(*) FILTER (actor_type NOT IN ('traveler', 'approver', 'admin', 'system')),
        'matches event_name warn': count(*) FILTER (NOT regexp_full_match(event_name, '[a-z]+(_[a-z]+)+')),
        'unbroken_chain previous_status error': (SELECT count(*) FROM status_chain_gaps),
        'allowed_transition new_status error': (SELECT count(*) FROM check_allowed_transitions),
        'contract payload warn': (SELECT count(*) FROM check_payload_contract)
    })) AS entry
    FROM bi_events
)
