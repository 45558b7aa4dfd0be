SELECT unnest(['comma', 'tab']) AS separator, * FROM order_reviews_n
