SELECT prep_year, prep_no, unnest(${outbound_offences}, recursive := true) FROM ${outbound_fact}
