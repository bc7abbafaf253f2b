WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n FROM ordered_products
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.n AS orders_a, b.n AS orders_b,
       pair_orders::DOUBLE * (SELECT count(DISTINCT basket) FROM counted) / (a.n::DOUBLE * b.n) AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.n, b.n
HAVING pair_orders >= 3
