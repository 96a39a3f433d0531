WITH states AS (
    SELECT *, row(email, name, country, age, signup_date, marketing_opt_in) AS state
    FROM shop_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingestion_timestamp
        ORDER BY email DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST, age DESC NULLS LAST,
            signup_date DESC NULLS LAST, marketing_opt_in DESC NULLS LAST
    ) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT customer_id, name, email, country, age, signup_date, marketing_opt_in,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp) AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
