-- uses: fct_payments_build
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT p.payment_key, p.reservation_id, f.payment_key AS parent_key
    FROM fct_payments_build p
    LEFT JOIN fct_payments_build f
        ON f.reservation_id = p.reservation_id AND f.final_status = 'failed' AND f.resolved_at >= f.initiated_at
        AND epoch_us(p.initiated_at) - epoch_us(f.resolved_at) BETWEEN 1 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY p.payment_key ORDER BY f.resolved_at DESC, f.payment_key DESC) = 1
),
chains AS (
    SELECT *, payment_key AS root_key, 1::BIGINT AS attempt_no FROM parents WHERE parent_key IS NULL
    UNION ALL
    SELECT p.*, c.root_key, c.attempt_no + 1 FROM parents p JOIN chains c ON c.payment_key = p.parent_key
)
SELECT * FROM chains
