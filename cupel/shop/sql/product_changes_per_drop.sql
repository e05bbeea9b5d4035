-- The drops that supplied a product's winner, with the winner before and after.
WITH changes AS ${product_changes},
winners AS (
    SELECT seen.drop_no AS after_drop, changes.*
    FROM (SELECT DISTINCT id, drop_no FROM changes) AS seen
    JOIN changes ON changes.id IS NOT DISTINCT FROM seen.id AND changes.drop_no <= seen.drop_no
    QUALIFY row_number() OVER (
        PARTITION BY seen.id, seen.drop_no
        ORDER BY "timestamp" DESC, changes.drop_no DESC, product_name DESC, price DESC,
            description DESC, stock DESC, company_name DESC
    ) = 1
)
SELECT drop_no, id, if(row_number() OVER by_drop = 1, 'insert', 'update') AS change_type,
    lag("timestamp") OVER by_drop AS old_timestamp, "timestamp" AS new_timestamp,
    lag(price) OVER by_drop AS old_price, price AS new_price,
    lag(stock) OVER by_drop AS old_stock, stock AS new_stock
FROM winners
WINDOW by_drop AS (PARTITION BY id ORDER BY after_drop)
QUALIFY drop_no = after_drop
