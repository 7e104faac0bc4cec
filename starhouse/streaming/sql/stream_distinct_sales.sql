SELECT DISTINCT * EXCLUDE (arrived_at) FROM crm_sales_delta
