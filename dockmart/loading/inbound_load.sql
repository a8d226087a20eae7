WITH winners AS ${taken_rows:inbound_as_of}
SELECT * FROM ${merged_rows:inbound_ref, asn, support, sku}
