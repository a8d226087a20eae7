"""Job registry, keyed by business area and by name. Each job is called as ``job(spark, source, **options)``."""

from dockmart.loading.audits import billing_load_drift, fact_key_audit
from dockmart.loading.corrections import (
    billing_fact_backfill,
    prep_totals_soft_delete,
    rebuild_billing_days,
    shipment_status_upsert,
)
from dockmart.loading.mart import mart_refresh, refresh
from dockmart.loading.recovery import stock_load_restart
from dockmart.loading.reloads import outbound_targeted_reload, reload
from dockmart.loading.replays import (
    inbound_load,
    item_master_load,
    outbound_load,
    outbound_report_load,
    stock_load,
    vas_billing_load,
    vas_billing_load_by_code,
)
from dockmart.loading.sync import vas_billing_sync
from dockmart.models.item_volume import item_volume_estimate
from dockmart.models.packing_risk import late_packing_risk
from dockmart.plans.audits.change_windows import (
    change_window_any_all,
    changed_preps_recompute,
)
from dockmart.plans.audits.landing import (
    approx_landing_lag,
    late_rows_missed,
    watermark_run_history,
)
from dockmart.plans.audits.source_quality import (
    join_fanout_check,
    orphan_reference_audit,
    source_column_profile,
    split_time_audit,
)
from dockmart.plans.billing.fact import vas_billing_fact, vas_billing_window
from dockmart.plans.billing.families import prep_billing_mother, split_family_roots
from dockmart.plans.billing.legacy import vas_billing_legacy, vas_billing_migration_diff
from dockmart.plans.billing.reports import vas_monthly_statement, vas_unbilled_services
from dockmart.plans.billing.services import order_line_slots, vas_service_lines
from dockmart.plans.inbound.fact import inbound_fact, inbound_window
from dockmart.plans.inbound.recall import receipt_recall_trace
from dockmart.plans.inbound.received import inbound_received
from dockmart.plans.inbound.reports import (
    appointment_punctuality,
    dock_to_stock_times,
    inbound_discrepancies,
)
from dockmart.plans.items.affinity import sku_order_affinity
from dockmart.plans.items.barcodes import (
    barcode_item_groups,
    latest_barcode,
    latest_barcode_ties,
    unscannable_barcodes,
)
from dockmart.plans.items.fact import item_master_fact, item_master_window
from dockmart.plans.outbound.fact import outbound_fact, outbound_window
from dockmart.plans.outbound.instructions import outbound_vas_summary, prep_comments
from dockmart.plans.outbound.lead_times import carrier_punctuality, order_cycle_times
from dockmart.plans.outbound.lines import outbound_quantities, prep_line_rollup
from dockmart.plans.outbound.reports import (
    daily_prep_backlog,
    order_fulfilment,
    outbound_flow_volumes,
    packing_punctuality,
)
from dockmart.plans.outbound.shipments import (
    shipment_attributes,
    shipment_milestones,
    shipment_plan_dates,
)
from dockmart.plans.outbound.sink import outbound_sink_conform, outbound_sink_violations
from dockmart.plans.outbound.transport import load_transport, shipping_request_status
from dockmart.plans.productivity.activities import (
    daily_packing,
    daily_picking,
    daily_put_away,
    daily_receiving,
    daily_shipping,
)
from dockmart.plans.productivity.handling import approx_distinct_handling
from dockmart.plans.productivity.report import (
    daily_productivity_report,
    productivity_report,
)
from dockmart.plans.productivity.spells import work_spell_productivity
from dockmart.plans.stock.allocation import open_line_allocation
from dockmart.plans.stock.fact import stock_fact, stock_positions, stock_window
from dockmart.plans.stock.journal import (
    daily_stock_balance,
    stock_ledger_reconciliation,
)
from dockmart.plans.stock.places import stock_storage_areas
from dockmart.plans.stock.reports import (
    sku_pick_classes,
    stock_ageing,
    stock_days_of_cover,
)
from dockmart.plans.stock.visibility import stock_visibility
from dockmart.plans.yard.reports import yard_dwell_daily, yard_hourly_occupancy
from dockmart.plans.yard.timeline import yard_timeline
from dockmart.sources.extracts import land_order_lines
from dockmart.sources.remote import land_billing_sources
from dockmart.storage.table import compact_table
from dockmart.streaming.billing import BILLING_STREAM, stream_billing_refresh
from dockmart.streaming.inbound import MATCHING_STREAM, stream_inbound_matching
from dockmart.streaming.stock import STOCK_STREAM, stream_stock_upsert
from dockmart.streaming.throughput import THROUGHPUT_STREAM, stream_hourly_throughput
from dockmart.streaming.yard import YARD_STREAM, stream_yard_status

AREAS = {
    "billing": [
        vas_billing_fact,
        vas_billing_window,
        vas_service_lines,
        order_line_slots,
        prep_billing_mother,
        split_family_roots,
        vas_billing_legacy,
        vas_billing_migration_diff,
        vas_monthly_statement,
        vas_unbilled_services,
    ],
    "inbound": [
        inbound_fact,
        inbound_window,
        inbound_received,
        inbound_discrepancies,
        dock_to_stock_times,
        appointment_punctuality,
        receipt_recall_trace,
    ],
    "yard": [yard_timeline, yard_dwell_daily, yard_hourly_occupancy],
    "items": [
        item_master_fact,
        item_master_window,
        latest_barcode,
        latest_barcode_ties,
        barcode_item_groups,
        unscannable_barcodes,
        sku_order_affinity,
    ],
    "stock": [
        stock_fact,
        stock_window,
        stock_positions,
        stock_visibility,
        stock_storage_areas,
        stock_ledger_reconciliation,
        daily_stock_balance,
        stock_ageing,
        stock_days_of_cover,
        sku_pick_classes,
        open_line_allocation,
    ],
    "outbound": [
        outbound_fact,
        outbound_window,
        prep_line_rollup,
        outbound_quantities,
        shipment_attributes,
        shipment_plan_dates,
        shipment_milestones,
        load_transport,
        shipping_request_status,
        outbound_vas_summary,
        prep_comments,
        outbound_sink_violations,
        outbound_sink_conform,
        outbound_flow_volumes,
        order_fulfilment,
        packing_punctuality,
        daily_prep_backlog,
        order_cycle_times,
        carrier_punctuality,
    ],
    "productivity": [
        daily_productivity_report,
        productivity_report,
        daily_receiving,
        daily_put_away,
        daily_picking,
        daily_packing,
        daily_shipping,
        approx_distinct_handling,
        work_spell_productivity,
    ],
    "loads": [
        refresh,
        mart_refresh,
        vas_billing_load,
        vas_billing_load_by_code,
        vas_billing_sync,
        outbound_load,
        outbound_report_load,
        reload,
        outbound_targeted_reload,
        inbound_load,
        stock_load,
        item_master_load,
        stock_load_restart,
        rebuild_billing_days,
        billing_fact_backfill,
        shipment_status_upsert,
        prep_totals_soft_delete,
        compact_table,
    ],
    "audits": [
        fact_key_audit,
        billing_load_drift,
        join_fanout_check,
        orphan_reference_audit,
        split_time_audit,
        source_column_profile,
        changed_preps_recompute,
        change_window_any_all,
        watermark_run_history,
        late_rows_missed,
        approx_landing_lag,
    ],
    "streams": [
        stream_stock_upsert,
        stream_yard_status,
        stream_hourly_throughput,
        stream_inbound_matching,
        stream_billing_refresh,
    ],
    "models": [late_packing_risk, item_volume_estimate],
    "sources": [land_order_lines, land_billing_sources],
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}

# The stream jobs above replay a source's history. These run the same streams on a live feed.
STREAMS = {
    job.name: job
    for job in (
        STOCK_STREAM,
        YARD_STREAM,
        THROUGHPUT_STREAM,
        MATCHING_STREAM,
        BILLING_STREAM,
    )
}
