WITH months AS (
    SELECT DISTINCT date_trunc('month', unnest([order_date, shipping_date, due_date]))::DATE AS month_start
    FROM order_lines
), days AS (
    SELECT month_start + unnest(range(day(last_day(month_start))))::INTEGER AS day, month_start FROM months
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS calendar_date, year(day)::INTEGER AS calendar_year,
       quarter(day)::INTEGER AS calendar_quarter, month_start, isoyear(day)::INTEGER AS iso_year,
       week(day)::INTEGER AS iso_week, isodow(day)::INTEGER AS iso_weekday, isodow(day) > 5 AS is_weekend
FROM days
