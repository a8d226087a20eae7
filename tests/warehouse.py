"""Source row factories for hand-written test cases. All data is synthetic.

The factories have mutually consistent defaults, so a test only overrides the fields relevant to it.
"""

from __future__ import annotations

from datetime import datetime

NOON = datetime(2025, 8, 12, 12)


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a timestamp in August 2025."""
    return datetime(2025, 8, day, hour, minute)


def split(prefix: str, timestamp: datetime) -> dict:
    """Split ``timestamp`` into the integer columns ``<prefix>_cc`` through ``<prefix>_hms``."""
    values = (
        *divmod(timestamp.year, 100),
        timestamp.month,
        timestamp.day,
        int(timestamp.strftime("%H%M%S")),
    )
    return {
        f"{prefix}_{suffix}": value
        for suffix, value in zip(("cc", "yy", "mm", "dd", "hms"), values)
    }


def header(prep_no: int, **special: object) -> dict:
    """Build a header row for an active prep split from prep 1."""
    order = {"order_year": 25, "order_no": 7, "order_ref": "O1", "principal": "ABC"}
    state = {
        "total_qty": 5,
        "done_qty": 5,
        "closed_flag": "0",
        "exit_flag": "0",
        "change_ts": NOON,
    }
    return (
        {"prep_no": prep_no, "mother_year": 25, "mother_no": 1}
        | order
        | state
        | special
    )


def line(line_no: int, prep_no: int, **special: object) -> dict:
    """Build a prep line with five pieces ordered and picked."""
    item_fields = {
        "sku": "8001",
        "owner": "GUG",
        "quality": "1ST",
        "ordered_qty": 5,
        "picked_qty": 5,
    }
    return (
        {"line_no": line_no, "prep_no": prep_no, "change_ts": NOON}
        | item_fields
        | special
    )


def order_line(**special: object) -> dict:
    """Build a launched order line for prep 1 with three labelled pieces."""
    line_fields = {"prep_no": 1, "order_ref": "O1", "order_pos": 1, "sku": "8001"}
    return (
        line_fields
        | {
            "qty": 3,
            "launch_status": "L",
            "vas01": "LBL0001 left sleeve",
            "change_ts": NOON,
        }
        | special
    )


def shipment(shipment_id: int, prep_no: int, **special: object) -> dict:
    """Build a shipment row for a packed prep."""
    order = {
        "shipment_id": shipment_id,
        "prep_no": prep_no,
        "order_ref": "O1",
        "principal": "ABC",
    }
    return (
        order
        | {"packed_flag": 1, "hallmark_flag": 0, "packed_ts": NOON, "change_ts": NOON}
        | special
    )


def order_shipment(shipment_id: int, **special: object) -> dict:
    """Build an order-level shipment row."""
    return shipment(shipment_id, prep_no=0, prep_year=0, **special)


def item(sku: str = "8001", **special: object) -> dict:
    """Build an item master row in the BAGS category."""
    return {
        "sku": sku,
        "brand_code": "12",
        "category": "BAGS",
        "family": "FLAT",
        "updated_ts": NOON,
    } | special


def barcode(
    sku: str, code: str, created_ts: datetime = NOON, **special: object
) -> dict:
    """Build an EAN-13 barcode row."""
    return (
        {"sku": sku, "id_type": "EAN13", "barcode": code}
        | split("created", created_ts)
        | special
    )


def unit(stock_id: int, **special: object) -> dict:
    """Build a row for an unallocated stock unit at a shelf location, already reported to the ERP."""
    item_fields = {
        "stock_type": "200",
        "sku": "8001",
        "quality": "1ST",
        "owner": "GUG",
        "qty": 4,
        "support": "S1",
    }
    location = {
        "location_id": 1,
        "aisle": "1S",
        "loc2": "A",
        "loc3": "1",
        "loc4": "2",
        "loc5": "B3",
    }
    state = {"parcel": " ", "line_no": 0, "reported_ts": NOON, "change_ts": NOON}
    return {"stock_id": stock_id} | item_fields | location | state | special


def receipt(receipt_no: int, **special: object) -> dict:
    """Build a validated receipt row for delivery D1."""
    delivery = {
        "receipt_year": 25,
        "receipt_no": receipt_no,
        "inbound_ref": "D1",
        "asn": "N1",
        "appointment": "A1",
    }
    return (
        delivery
        | {"validated_flag": "1", "change_ts": NOON}
        | split("validated", NOON)
        | special
    )


def announcement(**special: object) -> dict:
    """Build an advance shipping notice (ASN) row for ten pieces in delivery D1."""
    return {
        "inbound_ref": "D1",
        "asn": "N1",
        "support": "S1",
        "sku": "8001",
        "qty": 10,
        "change_ts": NOON,
    } | special


def movement(movement_id: int, **special: object) -> dict:
    """Build a stock movement row for ten pieces received on receipt 1."""
    item_fields = {
        "stock_id": 1,
        "support": "S1",
        "sku": "8001",
        "quality": "1ST",
        "sign": "+",
        "qty": 10,
    }
    event = {
        "movement_id": movement_id,
        "move_type": "100",
        "receipt_year": 25,
        "receipt_no": 1,
        "change_ts": NOON,
    }
    return event | item_fields | split("moved", NOON) | special


def yard_event(
    appointment: str, state: int, event_ts: datetime, **special: object
) -> dict:
    """Build a truck state change event for the warehouse's own yard."""
    timestamps = dict.fromkeys(("arrival_ts", "departure_ts", "event_ts"), event_ts)
    return (
        {
            "appointment": appointment,
            "yard_site": "1",
            "yard_depot": "4",
            "state": state,
        }
        | timestamps
        | special
    )


def code_list_entry(list_name: str, code: str, label: str | None) -> dict:
    """Build a lookup row that maps a code to its label."""
    return {"list_name": list_name, "code": code, "label": label}
