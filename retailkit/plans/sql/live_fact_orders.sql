-- live fact orders
SELECT * FROM live_fact
