FROM loans WHERE (status = 'Returned' AND return_date < DATE '2023-07-01') IS NOT TRUE
