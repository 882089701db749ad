SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, last_name FROM customer_feed
