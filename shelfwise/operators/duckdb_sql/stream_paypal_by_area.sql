SELECT {area} AS area, count(*) AS paypal_count FROM purchases WHERE payment_type = 'paypal' GROUP BY 1
