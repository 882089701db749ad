SELECT * EXCLUDE (street_name, apt_no) FROM customer_feed
