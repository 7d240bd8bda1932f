WITH applied AS (
    SELECT *
    FROM {{operators/newest_changes}} AS edit
    WHERE NOT EXISTS (
        SELECT 1
        FROM shipments AS kept
        WHERE kept.shipment_no = edit.shipment_no
          AND coalesce(kept.modifiedon > edit.modifiedon, kept.modifiedon IS NOT NULL))
)
SELECT * EXCLUDE (change_id, received_at, deleted), change_id FROM applied WHERE NOT deleted
UNION ALL
SELECT *, NULL FROM shipments ANTI JOIN applied USING (shipment_no)
