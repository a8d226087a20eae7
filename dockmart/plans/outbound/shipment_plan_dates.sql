WITH chosen AS (
    SELECT prep_year, prep_no,
           ${if_set:coalesce(mother.created_ts, child.created_ts)} AS created,
           coalesce(${if_set:mother.plan_pack_ts}, ${if_set:child.plan_pack_ts}) AS planned,
           coalesce(${if_set:mother.latest_pack_ts}, ${if_set:child.latest_pack_ts}) AS latest,
           coalesce(${if_set:mother.pickup_ts}, ${if_set:child.pickup_ts}) AS pickup,
           ${if_set:coalesce(mother.recalc_pickup_ts, child.recalc_pickup_ts)} AS recalculated_pickup,
           ${if_set:governing.delivery_ts} AS delivery
    FROM ${shipped_preps}
)
SELECT prep_year, prep_no,
       created::DATE AS integration_date, strftime(created, '%H:%M') AS integration_time,
       planned::DATE AS planned_packing_date, strftime(planned, '%H:%M') AS planned_packing_time,
       latest::DATE AS latest_packing_date, strftime(latest, '%H:%M') AS latest_packing_time,
       pickup::DATE AS pickup_date, recalculated_pickup, delivery::DATE AS delivery_date
FROM chosen
