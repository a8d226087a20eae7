"""Small synthetic source tables that cover edge cases.

Values are sampled from small pools to produce duplicate keys, tied timestamps and timestamps on window
boundaries. Nearly every column includes some null, blank or out-of-range values.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from dockmart.sources.schemas import SERVICE_SLOTS

SITES = [("001", "100")] * 8 + [("001", "200"), ("0002", "100")]
SKUS = ["8001", "8001", "8001", "8002", "8003", "7004", "5005", "8002 ", "8é", "9999"]
SUPPORTS = ["S1", "S2", "S3", "P1", "P2", " ", ""]
PARCELS = ["P1", "P2", "P3", " ", ""]
OWNERS = ["GUG", "GUG", "GUG", "AMF", "ZZ", "", " ", "LONG"]
QUALITIES = ["1ST", "1ST", "1ST", "2ND", "STD", "T49", "ZAL", "1S", ""]
QUANTITIES = [1, 1, 2, 3, 5, 8, 40, 0, -2]
FLAGS = ["0", "1"]
APPOINTMENTS = [f"A{number}" for number in range(24)] + ["a1", "WALK-IN", "WALK-IN"]
SLOT_TEXTS = [
    'LBL0001 left, "up"',
    "LBL0001",
    "BOX01",
    " BOX01  x",
    "box01",
    "TAG1",
    "NONE",
    "RFD",
    "???",
    "",
    "   ",
]
REQUEST_IDS = ["LOAD0120250812", "20250812_LOAD01", "LOAD0220250230x", "20250812_L3"]
REQUEST_IDS += ["LOAD01202508", "BY PHONE", "+1250812_L3"]
LABELS = [
    "plain)",
    "tag (#TAGS)",
    "box (#RE)BOX#ING)",
    "(#)",
    "é (# PADDED )",
    "",
    "long (#" + "X" * 60 + ")",
]

BOUNDARY_TIMES = [
    datetime(2025, 7, 31),
    datetime(2025, 8, 1),
    datetime(2025, 8, 7, 12),
    datetime(2025, 8, 11),
    datetime(2025, 8, 21, 12),
    datetime(2025, 8, 25),
    datetime(2025, 8, 28),
    datetime(2025, 8, 31, 23, 59, 59),
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, -1, 1, -4, -5, 30, -70)] + [
    timedelta(microseconds=-1)
]

# This time does not exist in the tests' time zone because it falls in the daylight saving time gap.
DST_GAP_TIME = datetime(2025, 3, 30, 2, 30)


class EdgeCaseTableGenerator:
    """Generates all twelve source tables from a seed, respecting only their key and non-null constraints."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        prep_numbers = [*range(1, 40), 1234567890, 1234567891]
        self.preps = sorted(
            {
                (*self.pick(SITES), self.pick([25, 25, 25, 24, 125]), n)
                for n in prep_numbers * 2
            }
        )
        self.receipts = sorted(
            {(*self.pick(SITES), self.pick([25, 24]), n) for n in [*range(1, 12)] * 2}
        )

    def build(self) -> dict[str, list[dict]]:
        """Return the generated rows, keyed by table name."""
        item_keys = [
            (sku, activity)
            for sku in sorted(set(SKUS) - {"9999"})
            for activity in ("100", "200")
        ]
        return {
            "prep_headers": [
                self.header(key) for key in self.preps if self.random.random() < 0.9
            ],
            "prep_lines": [self.prep_line(number) for number in range(1, 500)],
            "order_lines": self.with_copies([self.order_line() for _ in range(500)]),
            "shipments": [
                self.shipment(number) for number in self.random.sample(range(1000), 170)
            ],
            "item_master": [
                self.item(*key) for key in item_keys if self.random.random() < 0.85
            ],
            "item_barcodes": self.with_copies([self.barcode() for _ in range(120)]),
            "expected_inbound": self.with_copies(
                [self.announcement() for _ in range(150)]
            ),
            "receipts": [
                self.receipt(key) for key in self.receipts if self.random.random() < 0.9
            ],
            "stock_units": [self.unit(number) for number in range(1, 600)],
            "stock_movements": self.with_copies(
                [self.movement(number) for number in range(1200)]
            ),
            "yard_history": self.with_copies([self.yard_event() for _ in range(300)]),
            "code_lists": self.with_copies(self.codes()),
        }

    def pick(self, choices: Sequence):
        return self.random.choice(choices)

    def maybe(self, choices: Sequence, null: float = 0.07):
        return None if self.random.random() < null else self.pick(choices)

    def values(self, **choices: Sequence) -> dict:
        return {name: self.maybe(options) for name, options in choices.items()}

    def some(self, make_element: Callable[[], object]) -> list | None:
        return self.maybe(
            [[self.maybe([make_element()]) for _ in range(self.pick([0, 1, 2, 4]))]]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        return self.pick(BOUNDARY_TIMES) + self.pick(TIME_OFFSETS)

    def erp_times(self, *columns: str) -> dict:
        edge_cases = [datetime(1, 1, 1), datetime(1, 1, 1, 8), DST_GAP_TIME]
        return {name: self.maybe([self.time()] * 12 + edge_cases) for name in columns}

    def stamps(self) -> dict:
        change_ts = self.time()
        return {
            "change_ts": self.maybe(
                [change_ts] * 60 + [datetime(1899, 12, 31, 22), datetime(1800, 1, 1)]
            ),
            "landed_ts": change_ts
            + timedelta(hours=self.pick([0, 0, 0, 1, 4, 5, 100, 600, -2, -500])),
            "deleted_ts": self.maybe([self.time()], null=0.9),
        }

    def split(self, prefix: str) -> dict:
        valid_dates = [
            (20, 25, 8, 12),
            (20, 25, 8, 13),
            (20, 25, 3, 30),
            (20, 24, 2, 29),
            (20, 25, 9, 7),
            (20, 25, 9, 9),
        ]
        invalid_dates = [
            (0, 0, 0, 0),
            (20, 25, 2, 30),
            (20, 25, 13, 1),
            (19, 125, 8, 12),
            (100, 0, 1, 1),
            (20, -1, 1, 1),
        ]
        times = [0, 23000, 93005, 93005, 235959] * 4 + [
            240000,
            96000,
            93060,
            -1,
            1000000,
        ]
        parts = (
            *self.pick(valid_dates[:2] * 8 + valid_dates * 2 + invalid_dates),
            self.pick(times),
        )
        return {
            prefix + name: self.maybe([part], 0.01)
            for name, part in zip(("cc", "yy", "mm", "dd", "hms"), parts)
        }

    def prep(self, prep_key: tuple | None = None) -> dict:
        return dict(
            zip(
                ("depot", "activity", "prep_year", "prep_no"),
                prep_key or self.pick(self.preps),
            )
        )

    def of_receipt(self) -> dict:
        depot, activity, year, number = self.pick(self.receipts)
        return {"depot": depot, "activity": activity} | self.values(
            receipt_year=[year], receipt_no=[number] * 9 + [0]
        )

    def order(self) -> dict:
        return self.values(
            order_ref=["O1"] * 8 + ["O2", "ORDER-TOO-LONG"],
            principal=["ABC", "ABC", "DE", "F", "GHIJ"],
        )

    def header(self, prep_key: tuple) -> dict:
        mother_key = self.pick(
            [key for key in self.preps if key[:2] == prep_key[:2]]
            + [prep_key, (None, None, 25, 77)]
        )
        return {
            **self.prep(prep_key),
            **self.order(),
            **self.split("load_"),
            **self.stamps(),
            **self.values(
                order_no=[1, 2, 3, 51],
                order_year=[25, 2],
                customer=["K1", "K2", "CUSTOMER-0003"],
            ),
            **self.values(
                flow=["VAN", "van", "EDO", "TK9", "WTP"],
                exit_flag=FLAGS,
                closed_flag=["0"] * 7 + ["1"],
            ),
            **self.values(
                total_qty=QUANTITIES,
                done_qty=QUANTITIES,
                load_code=["LOAD01", "LOAD02", "L3", " "],
            ),
            **self.values(
                carrier=["T1", "T1", "T2", "T1 ", "T99999"], appointment=APPOINTMENTS
            ),
            "mother_year": self.maybe([mother_key[2]]),
            "mother_no": self.maybe([mother_key[3]], null=0.3),
            "comments": self.some(
                lambda: self.values(
                    seq=[1, 2, 2, -1], body=["b", "a", "", " ", "é", "📦" * 36]
                )
            ),
            "cancelled_parcels": self.some(lambda: self.pick(["P2", "P9"])),
        }

    def prep_line(self, number: int) -> dict:
        return {
            "line_no": number,
            **self.prep(),
            **self.split("wave_"),
            **self.split("pick_"),
            **self.stamps(),
            **self.values(
                sku=SKUS,
                owner=OWNERS,
                quality=QUALITIES,
                wave_code=["001", "9", " ", "ABCDE"],
            ),
            **self.values(ordered_qty=QUANTITIES, picked_qty=QUANTITIES * 4 + [10**10]),
            **self.values(
                pick_type=["001", "002", "003", "004"],
                workshop=["000", "100", "105", "300", "305", "400"],
            ),
            **self.values(
                pick_support=SUPPORTS,
                pick_done=["1"] * 8 + ["0"],
                pick_void=["0"] * 8 + ["1"],
            ),
        }

    def order_line(self) -> dict:
        slots = self.pick(
            [SERVICE_SLOTS[:1], SERVICE_SLOTS[:1], self.random.sample(SERVICE_SLOTS, 3)]
        )
        line = self.prep() | {
            slot: self.maybe(SLOT_TEXTS[:2] * 4 + SLOT_TEXTS) for slot in slots
        }
        return {
            **line,
            **self.order(),
            **self.stamps(),
            **self.values(
                prep_no=[line["prep_no"]], order_pos=[1, 1, 2], sku=SKUS, qty=QUANTITIES
            ),
            **self.values(launch_status=["L"] * 8 + ["", " "]),
        }

    def shipment(self, number: int) -> dict:
        def make_transmission() -> dict:
            _, _, year, prep_no = self.pick(self.preps)
            return self.values(
                prep_code=[f"{year:02d}"[:2] + f"{prep_no:09d}"[:9]],
                sent_ts=[self.time()],
            )

        text_values = ["IT", "007", "0", "12\n", "", "  ", "٣"] * 3 + [
            "0000102963-AND-SOME-MORE"
        ]
        text_columns = (
            "country",
            "erp_carrier",
            "route",
            "external_id",
            "invoice_code",
        )
        return {
            "shipment_id": number,
            **self.prep(),
            **self.pick([{}] * 9 + [{"prep_year": 0, "prep_no": 0}]),
            **self.order(),
            **self.stamps(),
            **{name: self.maybe(text_values, null=0.3) for name in text_columns},
            **self.values(
                channel=["ECOM", "RETAIL", None], priority=[1, 9, -9, 10, None]
            ),
            **self.values(eu_flag=["1", "1", " ", None], urgent_flag=[*FLAGS, None]),
            **self.values(
                delivery_block=[" ", "Z1", "Z1", None], request_id=REQUEST_IDS
            ),
            **self.values(
                hallmark_flag=[0] * 8 + [1, 2],
                packed_flag=[1] * 8 + [0, 2],
                shipped_flag=[0, 1, 2],
            ),
            **self.erp_times(
                "packed_ts", "shipped_ts", "invoice_ts", "created_ts", "delivery_ts"
            ),
            **self.erp_times(
                "plan_pack_ts", "latest_pack_ts", "pickup_ts", "recalc_pickup_ts"
            ),
            "transmissions": self.some(make_transmission),
        }

    def item(self, sku: str, activity: str) -> dict:
        def make_storage_entry() -> dict:
            families = self.values(
                variant=["03", "03", "01"],
                storage_family=["A", "B"],
                prep_family=["DMS", "MAN"],
            )
            return families | self.split("")

        measurements = [Decimal(text) for text in ("0", "0.001", "12.345", "80", "-3")]
        attribute_columns = ("sku_type", "model", "colour", "size_code", "subcategory")
        timestamps = self.stamps()
        return {
            "sku": sku,
            "activity": activity,
            **timestamps,
            **self.split("info_"),
            **self.values(
                **dict.fromkeys(
                    ("weight", "height", "width", "depth", "volume"), measurements
                )
            ),
            **self.values(**dict.fromkeys(attribute_columns, ["01", "b", " "])),
            **self.values(
                category=["BAGS", "SHOES", "SMALL LEATHER GOODS, OTHER"],
                description=["δέμα " * 500, ""],
            ),
            **self.values(
                brand_code=["12", "18", "GG", "3406"],
                family=["CAPO_A", "CAPO_A", "CAPO_S", "CAPO_V"],
            ),
            **self.values(
                weight_uom=["KG", "G", "LB"], scanned_flag=FLAGS, fragile_flag=FLAGS
            ),
            "storage": self.some(make_storage_entry),
            "updated_ts": timestamps["change_ts"],
        }

    def barcode(self) -> dict:
        barcodes = (
            [f"{number:03d}" for number in range(60)]
            + ["3617132449729"] * 9
            + [" 001", "002 ", "", " "]
        )
        return {
            "sku": self.pick(SKUS * 4 + [f"6{number:03d}" for number in range(30)]),
            "activity": self.pick(["100", "100", "200"]),
            "landed_ts": self.time(),
            **self.split("created_"),
            **self.split("updated_"),
            **self.pick(
                [
                    {},
                    {
                        "created_yy": 26,
                        "created_mm": 1,
                        "created_dd": 1,
                        "created_hms": None,
                    },
                ]
            ),
            **self.values(id_type=["EAN13"] * 8 + ["ean13", "UPC"], barcode=barcodes),
        }

    def delivery(self) -> dict:
        return self.values(inbound_ref=["D1", "D1", "D2"], asn=["N1", "N1", "N2"])

    def announcement(self) -> dict:
        depot, activity = self.pick(SITES)
        inbound_line = self.values(
            depot=[depot],
            activity=[activity],
            support=SUPPORTS,
            sku=SKUS,
            qty=QUANTITIES,
        )
        return inbound_line | self.delivery() | self.stamps()

    def receipt(self, receipt_key: tuple) -> dict:
        def make_interface_entry() -> dict:
            return self.values(
                support=SUPPORTS,
                put_away_ts=[self.time() + timedelta(days=9)],
                sent_ts=[self.time()],
            )

        return {
            **dict(
                zip(("depot", "activity", "receipt_year", "receipt_no"), receipt_key)
            ),
            **self.delivery(),
            **self.stamps(),
            **self.split("planned_"),
            **self.split("validated_"),
            **self.values(appointment=APPOINTMENTS, validated_flag=["1", "1", "0"]),
            "interface": self.some(make_interface_entry),
        }

    def unit(self, number: int) -> dict:
        aisles = [
            "1SA",
            "1SA",
            "1SA",
            "3T",
            "0RCD",
            "2G",
            "XCS",
            "0D",
            "0DCD",
            "1J",
            " 1S",
            "1s",
            "",
        ]
        return {
            "stock_id": number,
            **self.of_receipt(),
            **self.split("created_"),
            **self.stamps(),
            **self.values(
                stock_type=["200"] * 5 + ["900", "900", "300"],
                sku=SKUS,
                quality=QUALITIES,
                owner=OWNERS,
            ),
            **self.values(
                block_code=["PTW", "RMQ", " ", "ptw"],
                qty=QUANTITIES,
                support=SUPPORTS,
                parcel=PARCELS,
            ),
            **self.values(
                loaded_flag=FLAGS, line_no=[0, self.random.randrange(1, 520)]
            ),
            **self.values(reported_ts=[self.time(), None]),
            **self.values(
                location_id=[1, 2, 3874, 3875], aisle=aisles, location_type=["P", "R"]
            ),
            **{
                name: self.maybe(["1"], null=0.02)
                for name in ("loc2", "loc3", "loc4", "loc5")
            },
        }

    def movement(self, number: int) -> dict:
        origins = [
            ("RECV", "GOH"),
            ("RECVG", "OH"),
            ("LANE", "001"),
            ("QC  ", "IN"),
            ("RECV", "HV"),
            ("MZN", "1"),
        ]
        zone, lane = self.pick(origins)
        support = self.maybe(SUPPORTS)
        return {
            "movement_id": number,
            "support": support,
            **self.of_receipt(),
            **self.split("moved_"),
            **self.stamps(),
            **self.values(
                move_type=[
                    "100",
                    "100",
                    "100",
                    "220",
                    "330",
                    "340",
                    "010",
                    "010",
                    "020",
                    "500",
                ]
            ),
            **self.values(
                reason=["250", "260"],
                stock_type=["200"] * 8 + ["300"],
                program=["HLLG65"] * 8 + ["OTHER"],
            ),
            **self.values(
                stock_id=range(570, 620),
                sku=SKUS,
                quality=QUALITIES,
                parcel=[support] * 6 + PARCELS,
            ),
            **self.values(
                sign=["+", "+", "-", " "], qty=QUANTITIES, zone=[zone], lane=[lane]
            ),
            **self.values(
                to_aisle=["1C", "éC1", "C", "1c"],
                done_flag=["1", "1", "0"],
                badge=["U1", "U2"],
            ),
        }

    def yard_event(self) -> dict:
        appointment = self.pick(APPOINTMENTS)
        start = BOUNDARY_TIMES[APPOINTMENTS.index(appointment) % 3]

        def get_candidate_times(minutes: int) -> list[datetime]:
            return [
                start + timedelta(minutes=minutes + offset)
                for offset in (0, 0, 0.251, 30, 60, 180)
            ]

        state, status, minutes = self.pick(
            [(20, 1, 0), (60, 3, 60), (60, 11, 120), (99, 3, 180), (10, 3, 0)]
        )
        return {
            "landed_ts": self.time(),
            **self.values(
                appointment=[appointment],
                yard_site=["1"] * 9 + ["2"],
                yard_depot=["4"] * 9 + ["7"],
            ),
            **self.values(
                state=[state],
                status=[status],
                plate=["AB1", "ab1", "ZZ9"],
                dock=["1", "2", "3", "3", "9"],
            ),
            **self.values(
                arrival_ts=get_candidate_times(0),
                departure_ts=get_candidate_times(180),
                event_ts=get_candidate_times(minutes),
            ),
        }

    def codes(self) -> list[dict]:
        code_lists = {
            "VAS": ["LBL0001   ", "LBL0001", " BOX01", "BOX01 ", "TAG1", "NONE", "RFD"],
            "CARRIER": ["T1", "T1", "T2", "TAG1", "9"],
            "DOCK": ["1", "1", "2", "3"],
        }
        return [
            {"list_name": name, "code": code, "label": self.maybe(LABELS, null=0.15)}
            for name, codes in code_lists.items()
            for code in codes
        ]
