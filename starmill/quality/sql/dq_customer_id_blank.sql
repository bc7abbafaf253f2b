SELECT cid, bdate, gen FROM dq_demographic_rows WHERE check_name = 'customer_id_blank'
