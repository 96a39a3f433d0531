-- Cleaned customers: stripped upper-case country, named rows only, email filled, distinct rows.
WITH clean_customers AS (
    SELECT DISTINCT customer_id, name, COALESCE(email, 'Unknown') AS email,
        upper(regexp_replace(country, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS country,
        age, signup_date, marketing_opt_in, ingestion_timestamp
    FROM shop_customers
    WHERE name IS NOT NULL
)
SELECT * FROM clean_customers
