WITH taken AS ${taken_rows:items_as_of}, winners AS ${item_winners}
SELECT * FROM ${merged_rows:fact_key}
