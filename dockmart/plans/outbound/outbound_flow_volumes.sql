SELECT ${split_date:load_} AS load_date, flow, ${flow_description} AS flow_description,
       count(*) AS preps, count(*) FILTER ${cancelled} AS cancelled_preps, ${total:done_qty} AS picked_pieces
FROM ${main_site:prep_headers}
GROUP BY ALL
