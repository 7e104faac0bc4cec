SELECT *,
    concat_ws(
        ',',
        if(
            least(ifnull(sales_amount, 0), ifnull(quantity, 0), ifnull(price, 0)) <= 0
                OR sales_amount <> quantity * price,
            'amounts',
            NULL
        ),
        if(customer_key IS NULL, 'customer', NULL),
        if(sales_date > shipping_date OR sales_date > due_date, 'date_order', NULL),
        if(sales_date BETWEEN DATE '1900-01-01' AND DATE '2050-01-01', NULL, 'order_date'),
        if(product_key IS NULL, 'product', NULL)
    ) AS broken_rules
FROM fact_sales
WHERE broken_rules <> ''
