-- The exported sellers as a load stores them.
SELECT nullif(COLUMNS(*), '') FROM raw_sellers
