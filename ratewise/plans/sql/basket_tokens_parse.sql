-- Basket lines split on single spaces, empty pieces dropped.
SELECT basket_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS items FROM baskets
