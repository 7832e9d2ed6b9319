WITH lists AS (
    SELECT DISTINCT ON (is_new, seller_id) is_new, seller_id, seller_zip_code_prefix, seller_city,
           upper(seller_state) AS state
    FROM (SELECT false AS is_new, * FROM first_sellers UNION ALL BY NAME SELECT true AS is_new, *
        FROM snapshot_full_refresh)
    WHERE seller_id IS NOT NULL
    ORDER BY seller_zip_code_prefix, seller_city, state
), versions AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, state, bool_and(is_new) AS opened,
           bool_or(is_new) AS is_current,
           (SELECT max(landed_at) FROM landing_files WHERE file_name = 'sellers.csv') AS changed_at
    FROM lists
    GROUP BY seller_id, seller_zip_code_prefix, seller_city, state
)
SELECT seller_id, (row_number() OVER (PARTITION BY seller_id ORDER BY opened))::INTEGER AS version,
       seller_zip_code_prefix, seller_city, state AS seller_state,
       if(opened, changed_at, NULL) AS valid_from, if(is_current, NULL, changed_at) AS valid_to, is_current
FROM versions
