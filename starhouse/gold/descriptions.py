"""Descriptions of all gold columns in schema order, used as column comments on the views."""

COLUMN_DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "Position of the row by customer id, from 1. It shifts with silver.",
        "customer_id": "Id of the customer in the CRM; sales lines refer to it.",
        "customer_number": "Customer number, which links the CRM to both ERP tables.",
        "first_name": "Given name, without outer spaces.",
        "last_name": "Family name, without outer spaces.",
        "country": "Country from the ERP: n/a if left blank there, null if the ERP has no row.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Male, Female or n/a. The CRM decides; the ERP fills its gaps.",
        "birthdate": "Day of birth from the ERP; null if missing or in the future.",
        "create_date": "Day on which the latest CRM record of the customer was made.",
    },
    "dim_products": {
        "product_key": "Position of the row by start date and product number, from 1.",
        "product_id": "Id of the current product version in the CRM.",
        "product_number": "CRM key without its category part; sales lines refer to it.",
        "product_name": "Name of the product, as the CRM delivers it.",
        "category_id": "Category part of the CRM key, spelled as in the ERP.",
        "category": "Top level of the ERP classification; null if the ERP lacks the id.",
        "subcategory": "Second level of the ERP classification.",
        "maintenance": "Yes if products of the subcategory need maintenance, otherwise No.",
        "cost": "Cost of one unit in whole currency units; 0 if the CRM gives none.",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a.",
        "start_date": "Day from which the current version applies.",
    },
    "fact_sales": {
        "order_number": "Order that the line belongs to; an order may have many lines.",
        "product_key": "Row of dim_products that was sold; null for an unknown product.",
        "customer_key": "Row of dim_customers that bought; null for an unknown customer.",
        "sales_date": "Day of the order; null if the source gives no real day.",
        "shipping_date": "Day of shipping; null if the source gives no real day.",
        "due_date": "Day on which payment is due; null if the source gives no real day.",
        "sales_amount": "Value of the line in whole currency units, repaired from units and price.",
        "quantity": "Units sold, as delivered.",
        "price": "Price of one unit, derived from the amount if missing or not positive.",
    },
}
