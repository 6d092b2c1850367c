-- uses: lifecycle_events, stg_reservations_scd2
WITH logged AS (
    SELECT
        entity_id AS reservation_id,
        timezone('UTC', occurred_at)::DATE AS transition_date,
        if(e.previous_status IN ('initialized', 'requested'), 'pending', e.previous_status) AS previous_status,
        if(e.new_status IN ('initialized', 'requested'), 'pending', e.new_status) AS new_status,
        count(*) AS logged_count
    FROM lifecycle_events e
    WHERE entity_type = 'booking'
    GROUP BY 1, 2, 3, 4
)
SELECT l.*, logged_count - (h.reservation_id IS NOT NULL)::INT AS missed_count
FROM logged l
LEFT JOIN stg_reservations_scd2 h
    ON h.reservation_id = l.reservation_id AND valid_from = transition_date AND h.new_status = l.new_status
    AND h.previous_status IS NOT DISTINCT FROM l.previous_status
WHERE l.previous_status IS DISTINCT FROM l.new_status AND missed_count > 0
