SELECT cst_id AS customer_id, sls_ord_num AS order_number, sls_prd_key AS product_number,
       s.delivered_at AS sale_delivered_at, cst_key AS customer_number, c.delivered_at AS customer_delivered_at
FROM crm_sales_delta s
JOIN crm_cust_delta c ON sls_cust_id = cst_id
WHERE s.delivered_at BETWEEN c.delivered_at - INTERVAL 72 HOURS AND c.delivered_at + INTERVAL 72 HOURS
