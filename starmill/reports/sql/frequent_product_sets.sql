WITH RECURSIVE extent AS (
    SELECT count(DISTINCT basket) AS orders FROM ordered_products
), occurrences AS (
    SELECT basket, [item] AS items FROM ordered_products
    UNION ALL
    SELECT o.basket, list_append(o.items, item)
    FROM occurrences o
    JOIN ordered_products p ON p.basket = o.basket AND item > o.items[-1]
    WHERE len(o.items) < 4
    QUALIFY count(*) OVER (PARTITION BY o.items, item) >= greatest(5, (FROM extent) / 10000)
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
       len(items)::INTEGER AS set_size, count(*) AS order_count, order_count / (FROM extent) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items
