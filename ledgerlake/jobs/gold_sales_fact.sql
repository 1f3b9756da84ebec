-- The daily sales fact over silver (silver as stated in silver_build.sql).
WITH silver AS ({silver}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id, date_id, location_id, year, month, day
        ORDER BY quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM silver
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
)
SELECT user_id, product_id, date_id, location_id, quantity, unit_price,
       unit_price * quantity AS amount_spent, year, month, day
FROM ranked WHERE rn = 1
