-- Reading the catalog text back gives the catalog's ids and titles.
SELECT item_id, title FROM catalog
