SELECT branch_code, '(' || substr(branch_phone, 1, 3) || ')' || substr(branch_phone, 4, 3) || '-' || substr(branch_phone, 7, 4) AS branch_phone FROM branch_feed
