WITH taken AS ${taken_rows:outbound_as_of}, winners AS ${outbound_winners}
SELECT * FROM ${merged_rows:fact_key}
