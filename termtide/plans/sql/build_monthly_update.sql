SELECT * FROM monthly_update
