SELECT order_month, revenue FROM (${stream_monthly_revenue})
