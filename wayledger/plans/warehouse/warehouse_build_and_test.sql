-- uses: stg_payments_full_refresh, stg_reservations_scd2, fct_payments_build
-- uses: check_duplicate_keys, check_orphan_payments
-- Each table's violations are keyed by "<test> <column_name>".
WITH counts(table_name, table_rows, found) AS (
    SELECT 'raw_payments', count(*), MAP {
        'unique id': (SELECT count(*) FROM check_duplicate_keys WHERE table_name = 'raw_payments'),
        'not_null id': count(*) - count(id),
        'not_null reservation_id': count(*) - count(reservation_id)
    }
    FROM raw_payments
    UNION ALL
    SELECT 'raw_reservations', count(*), MAP {
        'not_null reservation_id': count(*) - count(reservation_id),
        'not_null snapshot_date': count(*) - count(snapshot_date),
        'unique reservation_id,snapshot_date':
            (SELECT count(*) FROM check_duplicate_keys WHERE table_name = 'raw_reservations')
    }
    FROM raw_reservations
    UNION ALL
    SELECT 'stg_payments', count(*), MAP {
        'unique payment_event_id': count(DISTINCT payment_event_id) FILTER (copies > 1),
        'not_null payment_event_id': count(*) - count(payment_event_id),
        'not_null reservation_id': count(*) - count(reservation_id),
        'relationships reservation_id': (SELECT count(*) FROM check_orphan_payments),
        'accepted_values status':
            count(*) FILTER (status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded')),
        'accepted_values action': count(*) FILTER (action NOT IN ('initiation', 'callback', 'resolution')),
        'accepted_range amount_usd': count(*) FILTER (amount_usd < 0),
        'not_null payment_id': count(*) FILTER (payment_id IS NULL AND action != 'initiation')
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY payment_event_id) AS copies FROM stg_payments_full_refresh)
    UNION ALL
    SELECT 'stg_reservations', count(*), MAP {
        'not_null reservation_id': count(*) - count(reservation_id),
        'not_null new_status': count(*) - count(new_status),
        'not_null valid_from': count(*) - count(valid_from),
        'not_null is_current': count(*) - count(is_current),
        'accepted_values new_status': count(*) FILTER (
            new_status NOT IN ('pending', 'approved', 'completed', 'pending_cancellation', 'cancelled')
        ),
        'accepted_values is_current': count(*) FILTER (is_current NOT IN (true, false)),
        'unique reservation_id,valid_from': count(DISTINCT (reservation_id, valid_from)) FILTER (copies > 1),
        'one_current reservation_id': count(DISTINCT reservation_id) FILTER (currents != 1)
    }
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY reservation_id, valid_from) AS copies,
            sum(is_current::INT) OVER (PARTITION BY reservation_id) AS currents
        FROM stg_reservations_scd2
    )
    UNION ALL
    SELECT 'fct_payments', count(*), MAP {
        'unique payment_key': count(DISTINCT payment_key) FILTER (copies > 1),
        'not_null payment_key': count(*) - count(payment_key),
        'not_null reservation_id': count(*) - count(reservation_id),
        'not_null final_status': count(*) - count(final_status),
        'not_null is_unresolved': count(*) - count(is_unresolved),
        'not_null had_failed_attempt_prior_24h': count(*) - count(had_failed_attempt_prior_24h),
        'accepted_values final_status':
            count(*) FILTER (final_status NOT IN ('pending', 'processing', 'succeeded', 'failed', 'refunded')),
        'accepted_values had_failed_attempt_prior_24h':
            count(*) FILTER (had_failed_attempt_prior_24h NOT IN (true, false)),
        'accepted_range amount_usd': count(*) FILTER (amount_usd < 0)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY payment_key) AS copies FROM fct_payments_build)
),
results AS (
    SELECT
        table_name,
        split_part(entry.key, ' ', 1) AS test,
        split_part(entry.key, ' ', 2) AS column_name,
        if(test = 'relationships' OR column_name = 'payment_id', 'warn', 'error') AS severity,
        entry.value AS violations,
        if(violations = 0, 'pass', severity) AS outcome,
        table_rows
    FROM (SELECT *, unnest(map_entries(found)) AS entry FROM counts)
)
SELECT *, bool_and(outcome != 'error') OVER () AS run_ok FROM results
