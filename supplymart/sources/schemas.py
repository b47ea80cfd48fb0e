"""Declared schemas of the source tables. Monetary amounts are in rupees, and timestamps have no time zone.

The jobs treat each table's first column as a unique, non-null primary key, with these exceptions: rows that share a
``delivery_id`` or a ``stock_line_id`` are exact duplicates, ``credit_note_id`` is not unique, and competitor listings
have no primary key.
"""

SOURCE_SCHEMAS = {
    "regions": """
        region_id bigint, region_code string, region_name string, regional_manager string,
        hq_city string, active_from date, status string
    """,
    "warehouses": """
        warehouse_id bigint, warehouse_code string, warehouse_name string, city string, region_id bigint,
        address_line string, pincode string, capacity_pallets int, chilled_capacity_pallets int,
        dock_count int, opened_date date, manager_name string, shift_pattern string,
        temp_monitoring string, wms_version string, status string
    """,
    "outlets": """
        outlet_id bigint, outlet_code string, outlet_name string, city string, region_id bigint,
        channel string, status string, is_deleted int, gst_number string, phone string,
        latitude double, longitude double
    """,
    "products": """
        product_id bigint, sku_code string, product_name string, brand string, category string,
        pack_size_value double, pack_size_uom string, mrp_inr decimal(18,2), list_price_inr decimal(18,2),
        is_chilled int, abc_class string, discontinued_date date
    """,
    "product_price_history": """
        price_history_id bigint, product_id bigint, mrp_inr decimal(18,2), list_price_inr decimal(18,2),
        effective_from date, effective_to date
    """,
    "outlet_orders": """
        order_id bigint, outlet_id bigint, order_date date, order_status string, source_system string,
        created_at string, order_value_gross_inr decimal(18,2), recorded_at timestamp_ntz
    """,
    "order_lines": """
        order_line_id bigint, order_id bigint, product_id bigint, qty_uom string, case_pack_at_order bigint,
        ordered_qty bigint, allocated_qty bigint, delivered_qty bigint, line_value_inr decimal(18,2)
    """,
    "deliveries": """
        delivery_id bigint, order_id bigint, route_id bigint, warehouse_id bigint, telematics_vendor string,
        planned_arrival string, actual_arrival string, delay_minutes bigint, delivery_status string,
        temperature_excursion_flag int, fuel_cost_inr decimal(18,2), recorded_at timestamp_ntz
    """,
    "returns_credit_notes": """
        credit_note_id bigint, order_id bigint, product_id bigint, return_date date, return_qty bigint,
        return_reason_code string, disposition string, credit_note_value_inr decimal(18,2)
    """,
    "carrier_responses": """
        response_id bigint, pull_id bigint, endpoint string, request_cursor string,
        fetched_at timestamp_ntz, http_status int, body string
    """,
    "site_pages": """
        fetch_id bigint, url string, city string, fetched_at timestamp_ntz, http_status int, html string
    """,
    "competitor_listings": """
        listing_id string, city string, title_raw string, retailer string, pack_size_raw string,
        category string, price_inr decimal(18,2), mrp_inr decimal(18,2), availability string,
        rating double, rating_count bigint, last_seen date, product_url string
    """,
    "inventory_snapshots": """
        stock_line_id bigint, warehouse_id bigint, snapshot_date date, product_id bigint, expiry_date date,
        on_hand_eaches bigint
    """,
}

# Tables from the distributor's own systems, as opposed to the carrier feed and the price trackers.
OPERATIONAL_TABLES = (
    "regions",
    "warehouses",
    "outlets",
    "products",
    "product_price_history",
    "outlet_orders",
    "order_lines",
    "deliveries",
    "returns_credit_notes",
)


class SourceError(Exception):
    """Raised when an input is missing or does not have the declared columns."""


def get_declared_columns(table: str) -> list[str]:
    return SOURCE_SCHEMAS[table].split()[::2]
