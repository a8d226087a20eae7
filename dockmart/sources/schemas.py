"""Declared schemas of the replicated tables.

Schemas are never inferred, so codes remain strings and keep their whitespace and leading zeros.
"""

SERVICE_SLOTS = [f"vas{position:02d}" for position in range(1, 26)]

_SLOT_COLUMNS = ", ".join(f"{slot} string" for slot in SERVICE_SLOTS)

SCHEMAS = {
    "prep_headers": """
        prep_no bigint, prep_year int, depot string, activity string,
        order_no bigint, order_year int, order_ref string, principal string, customer string,
        mother_no bigint, mother_year int, flow string, exit_flag string, closed_flag string,
        total_qty bigint, done_qty bigint,
        load_code string, load_cc int, load_yy int, load_mm int, load_dd int,
        carrier string, appointment string,
        comments array<struct<seq: int, body: string>>, cancelled_parcels array<string>,
        change_ts timestamp_ntz, landed_ts timestamp_ntz, deleted_ts timestamp_ntz
    """,
    "prep_lines": """
        line_no bigint, prep_no bigint, prep_year int, depot string, activity string,
        sku string, owner string, quality string, ordered_qty bigint, picked_qty bigint,
        wave_code string, wave_cc int, wave_yy int, wave_mm int, wave_dd int, wave_hms int,
        pick_type string, workshop string, pick_support string, pick_done string, pick_void string,
        pick_cc int, pick_yy int, pick_mm int, pick_dd int,
        change_ts timestamp_ntz, landed_ts timestamp_ntz, deleted_ts timestamp_ntz
    """,
    "order_lines": f"""
        prep_no bigint, prep_year int, depot string, activity string,
        order_ref string, order_pos int, sku string, qty bigint, launch_status string,
        {_SLOT_COLUMNS},
        change_ts timestamp_ntz, landed_ts timestamp_ntz, deleted_ts timestamp_ntz
    """,
    "shipments": """
        shipment_id bigint, prep_no bigint, prep_year int, depot string, activity string,
        principal string, order_ref string, country string, erp_carrier string, channel string,
        route string, priority int, eu_flag string, urgent_flag string, hallmark_flag int,
        delivery_block string, external_id string,
        packed_flag int, packed_ts timestamp_ntz, shipped_flag int, shipped_ts timestamp_ntz,
        invoice_code string, invoice_ts timestamp_ntz, created_ts timestamp_ntz,
        delivery_ts timestamp_ntz, plan_pack_ts timestamp_ntz, latest_pack_ts timestamp_ntz,
        pickup_ts timestamp_ntz, recalc_pickup_ts timestamp_ntz, request_id string,
        transmissions array<struct<prep_code: string, sent_ts: timestamp_ntz>>,
        change_ts timestamp_ntz, landed_ts timestamp_ntz, deleted_ts timestamp_ntz
    """,
    "item_master": """
        sku string, activity string, sku_type string, model string, colour string, size_code string,
        category string, subcategory string, description string, brand_code string, family string,
        weight decimal(18,3), weight_uom string,
        height decimal(18,3), width decimal(18,3), depth decimal(18,3), volume decimal(18,3),
        scanned_flag string, fragile_flag string,
        storage array<struct<
            variant: string, storage_family: string, prep_family: string,
            cc: int, yy: int, mm: int, dd: int, hms: int
        >>,
        info_cc int, info_yy int, info_mm int, info_dd int, info_hms int,
        updated_ts timestamp_ntz, landed_ts timestamp_ntz, deleted_ts timestamp_ntz
    """,
    "item_barcodes": """
        sku string, activity string, id_type string, barcode string,
        created_cc int, created_yy int, created_mm int, created_dd int, created_hms int,
        updated_cc int, updated_yy int, updated_mm int, updated_dd int, updated_hms int,
        landed_ts timestamp_ntz
    """,
    "expected_inbound": """
        inbound_ref string, asn string, depot string, activity string,
        support string, sku string, qty bigint, change_ts timestamp_ntz, landed_ts timestamp_ntz
    """,
    "receipts": """
        receipt_no bigint, receipt_year int, depot string, activity string,
        inbound_ref string, asn string, appointment string,
        planned_cc int, planned_yy int, planned_mm int, planned_dd int, planned_hms int,
        validated_flag string,
        validated_cc int, validated_yy int, validated_mm int, validated_dd int, validated_hms int,
        interface array<struct<support: string, put_away_ts: timestamp_ntz, sent_ts: timestamp_ntz>>,
        change_ts timestamp_ntz, landed_ts timestamp_ntz
    """,
    "stock_units": """
        stock_id bigint, depot string, activity string, stock_type string,
        sku string, quality string, owner string, block_code string, qty bigint,
        support string, parcel string, loaded_flag string, line_no bigint,
        receipt_no bigint, receipt_year int, location_id bigint,
        aisle string, loc2 string, loc3 string, loc4 string, loc5 string, location_type string,
        created_cc int, created_yy int, created_mm int, created_dd int,
        reported_ts timestamp_ntz, change_ts timestamp_ntz, landed_ts timestamp_ntz
    """,
    "stock_movements": """
        movement_id bigint, depot string, activity string,
        move_type string, reason string, stock_type string, program string,
        stock_id bigint, sku string, quality string, support string, parcel string,
        sign string, qty bigint, receipt_no bigint, receipt_year int,
        zone string, lane string, to_aisle string, done_flag string, badge string,
        moved_cc int, moved_yy int, moved_mm int, moved_dd int, moved_hms int,
        change_ts timestamp_ntz, landed_ts timestamp_ntz
    """,
    "yard_history": """
        appointment string, yard_site string, yard_depot string, state int, status int,
        arrival_ts timestamp_ntz, departure_ts timestamp_ntz, event_ts timestamp_ntz,
        plate string, dock string, landed_ts timestamp_ntz
    """,
    "code_lists": "code string, list_name string, label string",
}
