SELECT * FROM film_details WHERE status = 'Released'
