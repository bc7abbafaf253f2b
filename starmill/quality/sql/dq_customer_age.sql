SELECT cid, bdate, calculated_age FROM dq_demographic_rows WHERE check_name = 'customer_age'
