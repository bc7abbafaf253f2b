"""Warehouse table names and explicit schemas. Schemas are never inferred."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELIVERIES = "crm_cust_delta"
PRODUCT_DELIVERIES = "crm_prd_delta"
SALES_DELIVERIES = "crm_sales_delta"
FEED_LINES = "feed_lines"

#: Required merge keys for each delivery table.
DELIVERY_KEYS = {
    CUSTOMER_DELIVERIES: ("cst_id",),
    PRODUCT_DELIVERIES: ("prd_id",),
    SALES_DELIVERIES: ("sls_ord_num", "sls_prd_key"),
}

#: Maximum length, in characters, of a text field in a landed file.
TEXT_WIDTH = 50

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _build_schema(
    base: StructType | None = None, /, **column_types: DataType
) -> StructType:
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


#: Schemas of the six source tables in load order, with columns in file order.
RAW_SCHEMAS: Mapping[str, StructType] = {
    CUSTOMERS: _build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: _build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: _build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: _build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: _build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

_CLEANSED_SCHEMAS = {
    **RAW_SCHEMAS,
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: _build_schema(
        **{
            field.name: DATE if field.name.endswith("_dt") else field.dataType
            for field in RAW_SCHEMAS[SALES]
        }
    ),
}

#: Schemas of the six silver tables, each ending with a load timestamp.
SILVER_SCHEMAS: Mapping[str, StructType] = {
    name: _build_schema(schema, dwh_create_date=TIMESTAMP)
    for name, schema in _CLEANSED_SCHEMAS.items()
}

#: Schemas of all tables in an extract folder: source tables, incremental deliveries and the raw line archive.
EXTRACT_SCHEMAS: Mapping[str, StructType] = {
    **RAW_SCHEMAS,
    CUSTOMER_DELIVERIES: _build_schema(RAW_SCHEMAS[CUSTOMERS], delivered_at=TIMESTAMP),
    PRODUCT_DELIVERIES: _build_schema(RAW_SCHEMAS[PRODUCTS], delivered_at=TIMESTAMP),
    SALES_DELIVERIES: _build_schema(RAW_SCHEMAS[SALES], delivered_at=TIMESTAMP),
    FEED_LINES: _build_schema(file_name=TEXT, line_no=BIGINT, feed=TEXT, line=TEXT),
}

#: Schema of the denormalized sales extract exported to CSV.
SALES_EXTRACT_SCHEMA = _build_schema(
    order_year=INT,
    order_number=TEXT,
    order_date=DATE,
    customer_id=BIGINT,
    first_name=TEXT,
    last_name=TEXT,
    country=TEXT,
    product_number=TEXT,
    product_name=TEXT,
    category=TEXT,
    sales_amount=INT,
    quantity=INT,
)
