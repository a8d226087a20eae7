WITH all_preps AS ${preps_with_shipments}
SELECT * FROM ${main_site:all_preps}
